"""Bounded samples of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds per label value: texts, and characters over all of them.
SAMPLE_TEXTS = 2_000
SAMPLE_CHARACTERS = 8_000_000
# Where the bound on characters is met, texts that take more than one part in so many of it are left out.
LEAST_TEXTS = 200


def labelled_sample(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS,
                    characters: int = SAMPLE_CHARACTERS) -> pd.DataFrame:
    """Texts with their labels: about ``texts`` of each label, chosen by a hash of the id.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``; rows with
    a null id or label are left out. Only ids and labels are counted first, so
    long texts are read for the chosen rows alone. The same rows are chosen
    however the tables are partitioned.

    Texts are never cut. If a label's texts exceed ``characters``, the longest are
    left out, so that they don't drive out the others; one text stays in any case.
    """
    labels = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    counts = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    chosen = F.lit(False)
    for label, n in counts.items():
        chosen = chosen | ((F.col("label") == F.lit(label)) & (draw < F.lit(1_000_000 * texts / n)))
    read = docs.select("doc_id", "text").join(F.broadcast(labels.where(chosen)), "doc_id")

    sizes = read.select("label", draw.alias("draw"), F.coalesce(F.length("text"), F.lit(0)).alias("size")).toPandas()
    size, kept = F.coalesce(F.length("text"), F.lit(0)), F.lit(False)
    for label in counts:
        own = sizes[sizes["label"] == label].sort_values(["draw", "size"])
        chosen = F.col("label") == F.lit(label)
        if own["size"].sum() > characters:
            longest = max(characters // LEAST_TEXTS, own["size"].min())
            own = own[own["size"] <= longest]
            fits = own["size"].cumsum() <= characters
            fits.iloc[0] = True
            chosen = chosen & (size <= F.lit(int(longest))) & (draw <= F.lit(int(own["draw"][fits].max())))
        kept = kept | chosen
    return read.where(kept).toPandas().sort_values("doc_id", ignore_index=True)
