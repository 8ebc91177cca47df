"""The direct-cast shortcut of the int rule agrees with the full pattern on any text."""

import random
import string

from pyspark.sql import functions as F

from mobility_lake.functions import readers


def _values(n=20000, seed=5):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.random()
        if k < 0.5:
            body = "".join(rng.choice(string.digits) for _ in range(rng.randint(1, 12)))
            out.append(rng.choice(["", " ", "\t", "\x01"]) + rng.choice(["", "+", "-"]) + body
                       + rng.choice(["", ".", ".0", ".00", ".5", "e3"]) + rng.choice(["", " ", "\n", " "]))
        else:
            out.append("".join(rng.choice(string.digits + " +-.eE\t\nx") for _ in range(rng.randint(0, 14))))
    return out + [None]


def test_int_shortcut_matches_pattern(spark):
    df = spark.createDataFrame([(v,) for v in _values()], "v string")
    bad = df.where(~readers.read_int("v").eqNullSafe(readers._int_by_pattern(F.col("v")))).limit(5).collect()
    assert not bad, bad
