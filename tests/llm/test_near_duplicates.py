"""Near copies in groups that are larger than one cell."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import near_duplicates


def chain(n, step=10, length=200):
    """Texts that each share most words with the next one, and few with those further on."""
    words = [str(random.Random(i).getrandbits(40)) for i in range(n * step + length)]
    return [" ".join(words[i * step:i * step + length]) for i in range(n)]


def variants(n, length=120):
    """Texts that differ from one another in a word or two each."""
    words = [str(random.Random(-1 - i).getrandbits(40)) for i in range(length)]
    return [" ".join([*words[:i], f"other{i}", *words[i + 1:]]) for i in range(n)]


@pytest.mark.parametrize("cell_shingles", [1500, near_duplicates.CELL_SHINGLES])
def test_links_across_cells_equal_all_pairs(spark, cell_shingles):
    texts = chain(40) + variants(40)
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    near = {i: {j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                           cell_shingles=cell_shingles).collect()
    # A link is missed with a chance of at most one in a hundred.
    want, got = {i: len(n) for i, n in near.items()}, {r["doc_id"]: r["n_links"] for r in rows}
    assert all(got[i] <= want[i] for i in want)
    assert sum(got.values()) >= 0.98 * sum(want.values())
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: 0 if i < 40 else 40 for i in want}


def test_a_longer_chain_meets_no_more_cells_per_document(spark):
    def copies(n):
        # Document i shares a prefix with the next two.
        met = spark.range(n).select("id", F.explode(F.sequence("id", F.col("id") + 2)).alias("prefix"))
        members = spark.range(n).select("id", F.lit(0).cast("long").alias("component"), F.lit(900).alias("size"), F.lit(1).alias("copies"))
        cells = near_duplicates.comparison_cells(met, members, cell_shingles=5000)
        return cells.agg(F.sum(F.size("others") + 1)).first()[0]
    assert copies(1600) < 2.5 * copies(800)
    assert copies(1600) <= 5 * 1600


def test_shared_shingles_equal_set_intersections():
    numbers = np.random.default_rng(3)
    core = np.arange(300)
    sets = [np.unique(np.concatenate([numbers.permutation(core)[:280], numbers.integers(300, 900, size)])) for size in (0, 5, 40, 200, 3)]
    index = near_duplicates.SharedShingles(sets)
    for i, a in enumerate(sets):
        assert index.with_each(i).tolist() == [len(np.intersect1d(a, b)) for b in sets]
