"""Column expressions over array columns: element-wise math, activations, losses."""
