"""Find secrets in documents: known formats by pattern, other credentials by how hard they are to guess.

A value that follows a credential word ("password is …", ``pwd=…``) may be a placeholder or a
real secret. Its guess cost tells them apart: the cheapest way to split it into common words,
dates, repeats, keyboard walks and single characters, as an attacker would try them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomnet.llm.schemas import with_fields
from loomnet.session import materialize
from loomnet.sources.tables import read_table

# Fixed formats: (kind, pattern, group that must have the least length, least length).
FORMATS = [
    ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# A value after a word for credentials; read in lower case by Spark and in any case by Python.
CONTEXT = (r"(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key)"
           r"""["']?(?:\x20*(?:=>|[:=])\x20*|\x20+is\x20+)["']?([^\s"'<>,;]+)""")
KINDS = [f[0] for f in FORMATS] + ["guess"]
SECRETS = "secrets array<struct<kind:string, start:int, end:int, log10_guesses:double>>"

KEYBOARD = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
SHIFTED = str.maketrans('!@#$%^&*()_+{}:"<>?', "1234567890-=[];',./")
LOOKALIKES = str.maketrans("0134578@$", "oleastbas")
DATE = re.compile(
    r"(?:19|20)\d\d"
    r"|(?:19|20)\d\d(?P<s>[-/.]?)(?P<a>\d\d?)(?P=s)(?P<b>\d\d?)"
    r"|(?P<a2>\d\d?)(?P<s2>[-/.]?)(?P<b2>\d\d?)(?P=s2)(?:(?:19|20)\d\d|\d\d)"
)
LONGEST_WORD = 24
LONGEST_UNIT = 32


def common_words(docs: DataFrame, most: int = 20_000) -> list[str]:
    """The ``most`` most frequent words of three or more letters a-z, the most frequent first.

    All texts are counted, but for values after credential words, so that a password that many
    documents repeat doesn't count as a word.
    """
    text = F.lower("text")
    text = F.when(text.rlike(CONTEXT), F.regexp_replace(text, CONTEXT, " ")).otherwise(text)
    words = docs.select(F.explode(F.split(text, "[^a-z]+")).alias("word")).filter(F.length("word").between(3, LONGEST_WORD))
    counted = materialize(words.groupBy("word").count().withColumn("size", F.floor(8 * F.log2("count")).cast("int")), "words")
    # how many words have about the same count tells which ones to sort: the driver gets few others
    least = left = 0
    for size, n in sorted(counted.groupBy("size").agg(F.count("*")).collect(), reverse=True):
        least, left = size, left + n
        if left >= most:
            break
    return [r["word"] for r in counted.filter(F.col("size") >= least).orderBy(F.desc("count"), "word").limit(most).collect()]


def is_date(text: str) -> bool:
    """A year, or a day, month and year in any usual order."""
    m = DATE.fullmatch(text)
    if not m:
        return False
    a, b = (int(m[x] or m[x + "2"] or 1) for x in "ab")
    return 1 <= min(a, b) <= 12 and 1 <= max(a, b) <= 31


def keyboard_steps(text: str) -> list[tuple[int, int] | None]:
    """The step from every key to the next one, None where they are no neighbours."""
    where = {key: (row, col) for row, keys in enumerate(KEYBOARD) for col, key in enumerate(keys)}
    at = [where.get(c) for c in text.translate(SHIFTED)]
    steps = [(b[0] - a[0], b[1] - a[1]) if a and b else None for a, b in zip(at, at[1:], strict=False)]
    return [s if s in ((0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)) else None for s in steps]


def repeats(text: str) -> dict[int, list[tuple[int, int]]]:
    """By start: (length of the unit, how often it follows itself), for units up to 32 characters."""
    found: dict[int, list[tuple[int, int]]] = {}
    for unit in range(1, min(LONGEST_UNIT, len(text) // 2) + 1):
        start = 0
        for i in range(unit, len(text) + 1):
            if i == len(text) or text[i] != text[i - unit]:
                if i - start >= 2 * unit:
                    found.setdefault(start, []).append((unit, (i - start) // unit))
                start = i - unit + 1
    return found


def log10_guesses(text: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``text`` takes.

    A word costs its rank (twice that if it has capitals or look-alike digits), a date 20,000,
    a repeat its unit times its count, a keyboard walk its starts, length and turns, and any
    other character 10.
    """
    low = text.lower()
    plain, steps, again = low.translate(LOOKALIKES), keyboard_steps(low), repeats(text)
    best = [0.0] + [math.inf] * len(text)

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i, cost in enumerate(best[:-1]):
        cost = best[i]
        reach(i + 1, cost + 1)
        for end in range(i + 3, min(len(text), i + LONGEST_WORD) + 1):
            if rank := ranks.get(low[i:end]) or ranks.get(plain[i:end]):
                reach(end, cost + math.log10(rank if low[i:end] in ranks and text[i:end] == low[i:end] else 2 * rank))
        if text[i].isdigit():
            for end in range(i + 4, min(len(text), i + 10) + 1):
                if is_date(text[i:end]):
                    reach(end, cost + math.log10(20_000 if end > i + 4 else 120))
        turns = 0
        for end in range(i + 1, len(text)):
            if steps[end - 1] is None or turns > 4:
                break
            turns += end > i + 1 and steps[end - 1] != steps[end - 2]
            if end >= i + 2:
                reach(end + 1, cost + math.log10(len(KEYBOARD) * 12 * (end + 1 - i)) + turns * math.log10(5))
        for unit, times in again.get(i, []):
            of_unit = log10_guesses(text[i : i + unit], ranks)
            for n in range(2, times + 1):
                reach(i + n * unit, cost + of_unit + math.log10(n))
    return best[-1]


def find_secrets(docs: DataFrame, words: list[str], least_guesses: float = 1e8) -> DataFrame:
    """Add ``secrets``: kind, start, end (code points, end exclusive) and guess cost of every secret.

    Kinds are the fixed formats ``assign``, ``access`` and ``hex``, and ``guess`` for a value after a
    credential word that takes ``least_guesses`` or more. Spans of different kinds may overlap; they are
    ordered by start, then kind. ``words`` are common words, the most common first. Null and empty
    texts have none; rows are judged one by one, so repeated rows give repeated results.
    """
    docs = docs.drop("secrets")
    schema = with_fields(docs, SECRETS)
    shared = docs.sparkSession.sparkContext.broadcast({w: i + 1 for i, w in reversed(list(enumerate(words)))})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        patterns = [(kind, re.compile(p, re.ASCII | re.IGNORECASE * (kind == "assign")), group, least) for kind, p, group, least in FORMATS]
        context = re.compile(CONTEXT, re.ASCII | re.IGNORECASE)
        kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("log10_guesses", pa.float64())]))
        for batch in batches:
            texts, found = batch["text"], [[] for _ in range(batch.num_rows)]

            def holding(pattern: str, any_case: bool, texts=texts) -> Iterator[tuple[int, str]]:
                """Texts with a match; few have one, and Arrow finds them faster than Python."""
                hits = pc.match_substring_regex(texts, pattern, ignore_case=any_case)
                for i in pc.indices_nonzero(pc.fill_null(hits, False)).to_pylist():
                    yield i, texts[i].as_py()

            for kind, pattern, group, least in patterns:
                for i, text in holding(pattern.pattern, kind == "assign"):
                    found[i] += [(kind, *m.span(), None) for m in pattern.finditer(text) if len(m[group]) >= least]
            for i, text in holding(CONTEXT, True):
                for m in context.finditer(text):
                    value = m[1].rstrip(".!?:)")
                    cost = log10_guesses(value, ranks)
                    if cost >= math.log10(least_guesses):
                        found[i].append(("guess", m.start(1), m.start(1) + len(value), cost))
            rows = [[dict(zip(("kind", "start", "end", "log10_guesses"), s, strict=True)) for s in sorted(f, key=lambda s: (s[1], KINDS.index(s[0])))] for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind_of)], names=schema.names)

    return docs.mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, common_words(docs)).select("doc_id", "secrets")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), count("guess"))
