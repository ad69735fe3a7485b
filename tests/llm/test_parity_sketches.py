"""Parity sketches spare comparisons but never rule out texts that are similar enough."""

import random

from pyspark.sql import functions as F

from spendkit.llm.near_duplicates import _few_differences, parity_sketches


def _shingles(text):
    words = text.split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))}


def test_sketches_keep_every_link_and_drop_heavily_edited_copies(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    texts = ["one", "two words"]
    for edits in [0, 1, 3, 6, 9, 10, 11, 12, 14, 20, 40, 80]:
        for _ in range(4):
            words = list(base)
            for at in rng.sample(range(400), edits):
                words[at] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [_shingles(t) for t in texts]
    rows = spark.createDataFrame([(i, t, len(s)) for i, (t, s) in enumerate(zip(texts, sets))], "id long, text string, n_shingles long")
    sketched = rows.join(parity_sketches(rows), "id").select("id", "n_shingles", "sketch")
    x = sketched.select(*[F.col(c).alias(f"x_{c}") for c in sketched.columns])
    allowed = {tuple(r) for r in x.join(sketched, F.col("x_id") < F.col("id")).where(_few_differences("x_", "")).select("x_id", "id").collect()}

    pairs = [(a, b) for b in range(len(texts)) for a in range(b)]
    linked = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    far = {(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) < 60 * len(sets[a] | sets[b])}
    assert linked and far
    assert linked <= allowed
    assert not far & allowed
