"""Full-batch training of one linear unit y ≈ w·x + b, grouped, from sufficient statistics.

For squared error the loss and both gradients of a full batch depend on the data only
through six moments: n, mean x, mean y, var x, var y and cov(x, y). So each group is
scanned once with partial aggregation, and every step after that runs on one row per
group inside a JVM higher-order ``aggregate``. The learning curve of 20 or 50 steps costs
one pass over the data, whatever its size, and a hot group costs no more than a small one.

With r = mean(e) = w·mx + b − my and e = w·x + b − y:
  mean(e²)   = w²·vxx − 2w·cxy + vyy + r²
  mean(e·x)  = w·vxx − cxy + mx·r
  mean(e)    = r
The centred form avoids the cancellation of raw second moments when the loss is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOMENT_COLS = ["n", "mx", "my", "vxx", "vyy", "cxy"]


def line_moments(df: DataFrame, x: Column | str, y: Column | str, group_cols=()) -> DataFrame:
    """One row per group with the six moments of (x, y) in double.

    Only rows holding both x and y count, so every moment is taken over the same rows.
    """
    xc = (F.col(x) if isinstance(x, str) else x).cast("double")
    yc = (F.col(y) if isinstance(y, str) else y).cast("double")
    src = df.select(*group_cols, xc.alias("_x"), yc.alias("_y")).filter(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg("_x").alias("mx"),
        F.avg("_y").alias("my"),
        F.var_pop("_x").alias("vxx"),
        F.var_pop("_y").alias("vyy"),
        F.covar_pop("_x", "_y").alias("cxy"),
    ]
    if group_cols:
        return src.groupBy(*group_cols).agg(*aggs)
    return src.agg(*aggs)


def _loss(w: Column, b: Column) -> Column:
    r = w * F.col("mx") + b - F.col("my")
    return w * w * F.col("vxx") - F.lit(2.0) * w * F.col("cxy") + F.col("vyy") + r * r


def _grads(w: Column, b: Column) -> tuple[Column, Column]:
    r = w * F.col("mx") + b - F.col("my")
    return w * F.col("vxx") - F.col("cxy") + F.col("mx") * r, r


def _clamp(v: Column, c: float) -> Column:
    return F.least(F.greatest(v, F.lit(-c)), F.lit(c))


def gd_curve(
    moments: DataFrame,
    steps: int = 20,
    rate: float = 1.0,
    clip_sum: float | None = None,
    group_cols=(),
    w0: float = 0.0,
    b0: float = 0.0,
) -> DataFrame:
    """Gradient-descent learning curve: (epoch, w, b after the step, loss before it).

    With ``clip_sum`` each summed gradient is clamped to [−c, c] before dividing by n.
    """
    hist_t = "array<struct<epoch:int,w:double,b:double,loss:double>>"
    init = F.struct(
        F.lit(float(w0)).alias("w"), F.lit(float(b0)).alias("b"), F.expr(f"cast(array() as {hist_t})").alias("h")
    )

    def step(acc: Column, t: Column) -> Column:
        w, b = acc["w"], acc["b"]
        gw, gb = _grads(w, b)
        if clip_sum is not None:
            n = F.col("n").cast("double")
            gw = _clamp(gw * n, clip_sum) / n
            gb = _clamp(gb * n, clip_sum) / n
        nw = w - F.lit(float(rate)) * gw
        nb = b - F.lit(float(rate)) * gb
        row = F.struct(t.cast("int").alias("epoch"), nw.alias("w"), nb.alias("b"), _loss(w, b).alias("loss"))
        return F.struct(nw.alias("w"), nb.alias("b"), F.concat(acc["h"], F.array(row)).alias("h"))

    curve = F.aggregate(F.sequence(F.lit(0), F.lit(steps - 1)), init, step)["h"]
    return moments.select(*group_cols, F.inline(curve))


def adam_curve(
    moments: DataFrame,
    steps: int = 50,
    rate: float = 0.1,
    b1: float = 0.9,
    b2: float = 0.999,
    eps: float = 1e-7,
    group_cols=(),
) -> DataFrame:
    """Full-batch Adam learning curve from zero weights and zero moments."""
    hist_t = "array<struct<epoch:int,w:double,b:double,loss:double>>"
    z = F.lit(0.0)
    init = F.struct(
        z.alias("w"), z.alias("b"), z.alias("mw"), z.alias("vw"), z.alias("mb"), z.alias("vb"),
        F.expr(f"cast(array() as {hist_t})").alias("h"),
    )
    B1, B2 = F.lit(float(b1)), F.lit(float(b2))

    def step(acc: Column, t: Column) -> Column:
        w, b = acc["w"], acc["b"]
        gw, gb = _grads(w, b)
        mw = B1 * acc["mw"] + (F.lit(1.0) - B1) * gw
        vw = B2 * acc["vw"] + (F.lit(1.0) - B2) * gw * gw
        mb = B1 * acc["mb"] + (F.lit(1.0) - B1) * gb
        vb = B2 * acc["vb"] + (F.lit(1.0) - B2) * gb * gb
        c1 = F.lit(1.0) - F.pow(B1, t + 1)
        c2 = F.lit(1.0) - F.pow(B2, t + 1)
        nw = w - F.lit(float(rate)) * (mw / c1) / (F.sqrt(vw / c2) + F.lit(float(eps)))
        nb = b - F.lit(float(rate)) * (mb / c1) / (F.sqrt(vb / c2) + F.lit(float(eps)))
        row = F.struct(t.cast("int").alias("epoch"), nw.alias("w"), nb.alias("b"), _loss(w, b).alias("loss"))
        return F.struct(
            nw.alias("w"), nb.alias("b"), mw.alias("mw"), vw.alias("vw"), mb.alias("mb"), vb.alias("vb"),
            F.concat(acc["h"], F.array(row)).alias("h"),
        )

    curve = F.aggregate(F.sequence(F.lit(0), F.lit(steps - 1)), init, step)["h"]
    return moments.select(*group_cols, F.inline(curve))


def loss_surface(moments: DataFrame, size: int = 100, divisor: int = 100, group_cols=()) -> DataFrame:
    """Mean squared error of every grid point (w, b) = (i / divisor, j / divisor), i and j
    in 0..size−1, for every group.

    Each group row generates its size² grid points with ``explode`` and evaluates the loss
    from its moments, so the cost is groups × grid points and never touches the samples.
    """
    ks = F.sequence(F.lit(0), F.lit(size - 1))
    grid = moments.select("*", F.explode(ks).alias("_i")).select("*", F.explode(ks).alias("_j"))
    w = F.col("_i") / F.lit(divisor)
    b = F.col("_j") / F.lit(divisor)
    return grid.select(*group_cols, w.alias("w"), b.alias("b"), _loss(w, b).alias("loss"))


def least_squares(moments: DataFrame, group_cols=()) -> DataFrame:
    """The least-squares line of each group: w* = cov/var, b* = my − w*·mx."""
    w = F.when(F.col("vxx") > 0, F.col("cxy") / F.col("vxx")).otherwise(F.lit(0.0))
    return moments.select(*group_cols, w.alias("w_star"), (F.col("my") - w * F.col("mx")).alias("b_star"))
