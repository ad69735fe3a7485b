"""Whiten embeddings: project centred vectors on their principal directions and scale each to unit spread.

The directions come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X.  Each step is one pass over the vectors in which every task multiplies
its rows with a direction v (X v) and the outcome with its rows again (X' u),
so only sums of one number per dimension travel.  Both families of vectors are
kept orthogonal to all earlier ones.  A left vector has an entry per row of the
table; it is stored as the combination y of dimensions that gives it, u = X y.
The singular values and vectors of the small bidiagonal matrix are then those of X.

Vectors are long integers, so their means and distances are exact.

Defined cases: a vector that is null, or holds a null or an entry that is not
finite, is left out, as is one whose length is not the most common one (the
longest, if several are); repeated rows all count and all return; a direction
without spread cannot be scaled and is no component; without two different
vectors the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.workspace import materialize

COMPONENTS = 32
#: Steps of an embedding's entries to the unit, and what is added to them.
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
#: A direction has converged when its residual is below this share of the largest spread.
RESIDUAL = 1e-14
#: Spread below this share of the largest is rounding.
ROUNDING = 1e-12


def stepped(table: DataFrame, column: str = "embedding") -> DataFrame:
    """Usable vectors of ``table`` as long integers: vec_id, x."""
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + OFFSET)
    return table.where(F.col(column).isNotNull() & finite & (F.size(column) > 0)).select("vec_id", whole.alias("x"))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    x = batch.column("x")
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the vector that ``of_rows`` makes of a block of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + of_rows(_rows(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "part"])

    parts = vectors.select("x").mapInArrow(add, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("total"))
    return np.array([r.total for r in sorted(parts.collect(), key=lambda r: r.at)])


@dataclass(frozen=True)
class Centre:
    """Number of vectors and exact sum of each dimension."""

    n: int
    sums: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each entry from its mean, without rounding."""
        return self.n * x - self.sums

    def distances(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.n


def _orthogonal(w: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    if basis:
        known = np.array(basis)
        for _ in range(2):  # once more for what rounding left
            w = w - (known @ w) @ known
    return w


def principal_directions(vectors: DataFrame, centre: Centre, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit vectors (as rows) of the ``wanted`` directions of largest spread."""
    size = len(centre.sums)
    draw = np.random.default_rng(5)
    right, left, images, small = [], [], [], np.zeros((size, size))
    v, link, largest = draw.standard_normal(size), 0.0, 0.0
    v /= np.linalg.norm(v)
    for k in range(size):
        right.append(v)
        z = v - link * left[-1] if left else v

        def there_and_back(x: np.ndarray, z: np.ndarray = z) -> np.ndarray:
            rows = centre.distances(x)
            return (rows @ z) @ rows / centre.n

        image = _summed(vectors, there_and_back, "double")
        for _ in range(2 if left else 0):
            shares = np.array(left) @ image
            z, image = z - shares @ np.array(left), image - shares @ np.array(images)
        length = np.sqrt(max(z @ image, 0.0))
        largest = max(largest, length)
        flat = length**2 <= ROUNDING * largest**2
        small[k, k] = 0.0 if flat else length
        left.append(np.zeros(size) if flat else z / length)
        images.append(np.zeros(size) if flat else image / length)
        if k + 1 == size:
            break
        w = _orthogonal(images[-1] - small[k, k] * v, right)
        link = np.linalg.norm(w)
        if link <= ROUNDING * largest:  # these directions are complete: go on with a new one
            link, w = 0.0, _orthogonal(draw.standard_normal(size), right)
        elif k + 1 >= wanted:
            last = np.linalg.svd(small[: k + 1, : k + 1])[0][-1, :wanted]
            if link * np.abs(last).max() <= RESIDUAL * largest:
                break
        small[k, k + 1], v = link, w / np.linalg.norm(w)
    steps = len(right)
    deviations, turned = np.linalg.svd(small[:steps, :steps])[1:]
    return deviations[:wanted] ** 2, (turned @ np.array(right))[:wanted]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, x array<long>).

    One row per vector: vec_id, n (vectors in all), deviation (squared distance
    of n * x from the sum of all x; null beyond 64 bits), whitened and explained
    (an entry per component: coordinate, and share of the whole variance) and
    identity_error, the largest difference between the covariance of the
    whitened coordinates and the identity.
    """
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    vectors = materialize(vectors)
    lengths = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    empty = vectors.sparkSession.createDataFrame([], schema)
    if lengths is None:
        return empty
    vectors = vectors.where(F.size("x") == lengths["length"])
    centre = Centre(lengths["count"], _summed(vectors, lambda x: x.sum(axis=0), "long"))
    variance = _summed(vectors, lambda x: np.array([(centre.distances(x) ** 2).sum()]), "double")[0] / centre.n
    if not variance:
        return empty
    spread, directions = principal_directions(vectors, centre, min(components, lengths["length"]))
    real = spread > ROUNDING * spread[0]
    scale = (directions[real] / np.sqrt(spread[real])[:, None]).T

    def moments(x: np.ndarray) -> np.ndarray:
        white = centre.distances(x) @ scale
        return np.concatenate((white.sum(axis=0), (white.T @ white).ravel()))

    sums = _summed(vectors, moments, "double") / centre.n
    kept = scale.shape[1]
    covariance = sums[kept:].reshape(kept, kept) - np.outer(sums[:kept], sums[:kept])
    error = float(np.abs(covariance - np.eye(kept)).max())
    shares = (spread[real] / variance).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            far = centre.scaled(_rows(batch))
            if float(np.abs(far).max()) ** 2 * far.shape[1] >= 2**63:
                exact = [sum(int(e) ** 2 for e in row) for row in far]
                squares = pa.array([s if s < 2**63 else None for s in exact], pa.int64())
            else:
                squares = pa.array((far**2).sum(axis=1))
            white = (far / centre.n) @ scale
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(np.full(n, centre.n)),
                    squares,
                    pa.array(white.tolist(), pa.list_(pa.float64())),
                    pa.array([shares] * n, pa.list_(pa.float64())),
                    pa.array(np.full(n, error)),
                ],
                names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(project, schema)


def whitening_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whitened coordinates of every usable embedding, a row per vector and component."""
    white = whiten(stepped(spark.read.parquet(f"{sf_dir}/embeddings.parquet")))
    each = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )
