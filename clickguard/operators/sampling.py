"""Exact-size seeded sampling: tier quotas and stratified train/test splits.

``sampleBy`` and ``randomSplit`` give sizes that vary with partitioning. Here
each row gets a seeded hash of its key, and a stratum's first rows in
(hash, key) order are taken, so the same seed and input always give the same
rows whatever the partitioning. Tier quotas are small by design, so each tier
is a top-n (every task keeps only its own n smallest hashes before the merge).
Different salts keep the sample and the split independent.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_QUOTAS = {"low": 300, "mid": 300, "high": 400}


class ShortStratumError(ValueError):
    """A stratum holds fewer rows than its quota."""


def seeded_hash(key: Column, seed: int, salt: str) -> Column:
    """Deterministic pseudo-random order: md5 of 'salt:seed:key'."""
    return F.md5(F.concat_ws(":", F.lit(salt), F.lit(str(seed)), key.cast("string")))


def stratified_sample(df: DataFrame, stratum: str, quotas: dict, key: str, seed: int = 42,
                      on_short: str = "error", salt: str = "tier") -> DataFrame:
    """Exactly ``quotas[s]`` rows of each stratum ``s``, without replacement, stacked by name.

    A stratum shorter than its quota fails with ``ShortStratumError`` unless
    ``on_short='take_all'``, which takes the whole stratum. Rows whose
    stratum is not in ``quotas`` (or null) are never drawn.
    """
    if on_short not in ("error", "take_all"):
        raise ValueError("on_short must be 'error' or 'take_all'")
    sizes = {r[stratum]: r["n"] for r in df.where(F.col(stratum).isin(*quotas)).groupBy(stratum).agg(F.count(F.lit(1)).alias("n")).collect()}
    short = {s: (sizes.get(s, 0), q) for s, q in quotas.items() if sizes.get(s, 0) < q}
    if short and on_short == "error":
        detail = ", ".join(f"{s}: {have} rows for a quota of {want}" for s, (have, want) in short.items())
        raise ShortStratumError(f"stratified sample cannot be drawn; short strata: {detail}")
    h = seeded_hash(F.col(key), seed, salt)
    parts = [
        df.where(F.col(stratum) == F.lit(s)).withColumn("_h", h).orderBy("_h", key).limit(int(q)).drop("_h")
        for s, q in quotas.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def split_quotas(class_sizes: dict, test_size: float = 0.2) -> dict:
    """Test rows per class: ceil(test_size * n) shared by largest remainder."""
    n = sum(class_sizes.values())
    t = math.ceil(test_size * n - 1e-9)
    exact = {c: t * m / n for c, m in class_sizes.items()} if n else {}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quotas.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), -class_sizes[c], c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, label: str, key: str, test_size: float = 0.2, seed: int = 42,
                     salt: str = "split") -> DataFrame:
    """Add ``split`` ('train'/'test') keeping each class's share; rows with a null label are dropped.

    Meant for a labelled sample (bounded by the sampling quotas): the class
    ranking runs as one window per class.
    """
    labelled = df.where(F.col(label).isNotNull())
    sizes = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = split_quotas(sizes, test_size)
    quota_col = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]) if quotas else None
    w = Window.partitionBy(label).orderBy(seeded_hash(F.col(key), seed, salt), key)
    ranked = labelled.withColumn("_rank", F.row_number().over(w))
    if quota_col is None:
        return ranked.withColumn("split", F.lit("train")).drop("_rank")
    return ranked.withColumn(
        "split", F.when(F.col("_rank") <= quota_col[F.col(label)], F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank")


def balanced_weights(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Row weight n / (classes * n_c): each present class then weighs n / classes in total."""
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, k = sum(sizes.values()), len(sizes)
    weights = {c: n / (k * m) for c, m in sizes.items()}
    if not weights:
        return df.withColumn(weight, F.lit(None).cast("double"))
    wmap = F.create_map(*[x for c, w_ in weights.items() for x in (F.lit(c), F.lit(float(w_)))])
    return df.withColumn(weight, wmap[F.col(label)].cast("double"))
