"""The manifest's roots and proofs against a tree hashed level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dealloom.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and per leaf the siblings on its way up as (left, digest)."""
    level, paths = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        parents = []
        for k in range(0, len(level), 2):
            run = level[k:k + 2]
            for at, (_, below) in enumerate(run):
                other = run[1 - at][0] if len(run) == 2 else ""
                for leaf in below:
                    paths[leaf].append((at == 1, other))
            parents.append((digest(*[d for d, _ in run]), [i for _, below in run for i in below]))
        level = parents
    return level[0][0], paths


@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 5, None: 1, "é": 16}, {"b": 67, "a": 17, "c": 4, None: 3},
                                    {str(i): i % 3 + 1 for i in range(21)}])
def test_same_as_a_tree_hashed_level_by_level(spark, monkeypatch, counts):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", 2)
    monkeypatch.setattr(manifest, "BLOCK", 4)
    rows = [(g, i, digest(f"{g}{i}"), "kept") for g, n in counts.items() for i in range(n)]
    got = manifest.with_proofs(spark.createDataFrame(rows[::-1], "lang string, id long, leaf string, row string"), "lang", "id")
    got = got.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    groups = sorted(counts, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in rows if r[0] == g]) for g in groups}
    root, tops = plain_tree([trees[g][0] for g in groups])
    assert len(got) == len(rows)
    for r in got:
        # A node alone on its way has an empty sibling; ways above the group follow those within.
        want = trees[r.lang][1][r.id] + tops[groups.index(r.lang)]
        assert [(s.digest and s.left, s.digest) for s in r.proof] == [(d and left, d) for left, d in want]
        assert (r.subroot, r.root, r.folded, r.row) == (trees[r.lang][0], root, root, "kept")


def test_leaf_digest_tells_nulls_and_bounds_apart(spark):
    rows = [("ab", "c", 1), ("a", "bc", 1), (None, "", None), ("", None, None), ("-", "é", 12)]
    df = spark.createDataFrame(rows, "a string, b string, n long")
    got = [r[0] for r in df.select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert got == [digest("2:ab", "1:c", "1:1"), digest("1:a", "2:bc", "1:1"), digest("-", "0:", "-"),
                   digest("0:", "-", "-"), digest("1:-", "2:é", "2:12")]


def test_changed_rows_do_not_verify(spark):
    rows = spark.range(3000).select("id", F.lit("x").alias("lang"), manifest.leaf_digest(F.col("id")).alias("leaf"),
                                    F.lit("old").alias("root"))
    got = manifest.with_proofs(rows, "lang", "id")
    assert sorted(got.columns) == ["id", "lang", "leaf", "proof", "root", "subroot"]
    changed = F.when(F.col("id") % 2 == 0, manifest.leaf_digest(F.col("id") + 1)).otherwise(F.col("leaf"))
    good = got.where(manifest.folded_root(changed, F.col("proof")) == F.col("root"))
    assert good.count() == 1500 and good.where("id % 2 = 0").count() == 0


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", 1, "f1"), ("a", 1, "f1"), ("a", None, "f2")], "lang string, id long, leaf string")
    got = manifest.with_proofs(rows, "lang", "id").collect()
    assert {r.root for r in got} == {digest(digest("f2", "f1"), digest("f1"))} and len(got) == 3
    assert manifest.with_proofs(rows.limit(0), "lang", "id").count() == 0
