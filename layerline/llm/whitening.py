"""Whitening embeddings: uncorrelated components of unit variance, the strongest first.

The directions are the right singular vectors of the centred vectors, which are never
multiplied with themselves, so that small components keep their digits. Tasks reduce
their rows to a triangular factor each by QR decompositions, block by block, and
factors meet until one is left. It is as wide as a vector, however many there are.

What is left to solve is small. Householder reflections make the factor bidiagonal.
The qd algorithm with shifts finds its singular values to full relative accuracy. A
twisted factorisation then gives each singular vector directly: elimination runs from
both ends and meets where the vector is largest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.sources.landing import read_table
from layerline.sources.staging import staged

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# Triangular factors that one task combines.
FACTORS = 16

EPS = np.finfo(float).eps


# ---------------------------------------------------------------------------
# Singular values and vectors of a small matrix
# ---------------------------------------------------------------------------


def _reflector(column: np.ndarray) -> tuple[np.ndarray, float]:
    """The unit vector whose reflection maps ``column`` onto its first axis, and what its first entry becomes."""
    size = float(np.linalg.norm(column))
    if not size:
        return np.zeros_like(column), 0.0
    end = -math.copysign(size, column[0])
    vector = column.copy()
    vector[0] -= end
    return vector / np.linalg.norm(vector), end


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, where ``matrix`` is U B V' for an orthogonal U that isn't kept."""
    left = np.array(matrix, dtype=float)
    width = left.shape[1]
    right, diagonal, upper = np.eye(width), np.zeros(width), np.zeros(max(0, width - 1))
    for step in range(width):
        vector, diagonal[step] = _reflector(left[step:, step])
        left[step:, step + 1:] -= 2 * np.outer(vector, vector @ left[step:, step + 1:])
        if step + 1 < width:
            vector, upper[step] = _reflector(left[step, step + 1:])
            left[step + 1:, step + 1:] -= 2 * np.outer(left[step + 1:, step + 1:] @ vector, vector)
            right[:, step + 1:] -= 2 * np.outer(right[:, step + 1:] @ vector, vector)
    return diagonal, upper, right


def _transformed(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """The next qd array and the least of its remainders; None if the shift was beyond the least value."""
    remainder = least = q[0] - shift
    new_q, new_e = [], []
    for here, following in zip(e, q[1:]):
        if remainder < 0:
            return None
        new_q.append(remainder + here)
        ratio = following / new_q[-1]
        new_e.append(here * ratio)
        remainder = remainder * ratio - shift
        least = min(least, remainder)
    return None if remainder < 0 else ([*new_q, remainder], new_e, least)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, largest first."""
    found, blocks = [], [([float(a) ** 2 for a in diagonal], [float(b) ** 2 for b in upper], 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        shift = 0.0
        while len(q) > 1:
            # Where an off-diagonal entry no longer counts, the matrix falls into two.
            split = next((n for n in reversed(range(len(e))) if e[n] <= EPS ** 2 * (shifted + min(q[n], q[n + 1]))), None)
            if split is not None:
                blocks.append((q[:split + 1], e[:split], shifted))
                q, e, shift = q[split + 1:], e[split + 1:], 0.0
                continue
            moved = _transformed(q, e, shift)
            if moved is None:
                shift = shift / 4 if shift > EPS * min(q) else 0.0
                continue
            shifted += shift
            q, e, least = moved
            # The least remainder bounds the least value from above; near the end it is very close.
            shift = max(0.0, least - math.sqrt(least * e[-1])) if e[-1] < least else least / 4
        found += [value + shifted for value in q]
    return np.sort(found)[::-1]


def _pivot(remainder: float, entry: float, tiny: float) -> tuple[float, float]:
    """The sum of both, never zero, and the remainder's share of it."""
    if not remainder and not entry:
        return tiny, 1.0
    pivot = remainder + entry or tiny
    return pivot, remainder / pivot


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B less ``value``: multipliers from the top and from the bottom, and the pivot of each place to meet."""
    size = len(diagonal)
    above, below, pivots = np.zeros(size), np.zeros(size), np.zeros(size)
    tiny = EPS ** 2 * value
    remainder = -value
    for n in range(size - 1):
        pivots[n] = remainder
        pivot, share = _pivot(remainder, diagonal[n] ** 2, tiny)
        above[n] = diagonal[n] * upper[n] / pivot
        remainder = upper[n] ** 2 * share - value
    pivots[-1] = remainder + diagonal[-1] ** 2
    remainder = diagonal[-1] ** 2 - value
    for n in reversed(range(size - 1)):
        pivot, share = _pivot(remainder, upper[n] ** 2, tiny)
        below[n] = diagonal[n] * upper[n] / pivot
        pivots[n] += diagonal[n] ** 2 * share
        remainder = diagonal[n] ** 2 * share - value
    return above, below, pivots


def singular_vectors(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The right singular vectors for ``squares``, one a row.

    Equal or nearly equal values share a space of vectors. There, the elimination
    meets at the best place that still gives something new.
    """
    vectors: list[np.ndarray] = []
    for value in squares:
        above, below, pivots = _twisted(diagonal, upper, value)
        best = None
        for meet in np.argsort(np.abs(pivots), kind="stable"):
            vector = np.zeros(len(diagonal))
            vector[meet] = 1
            for n in reversed(range(meet)):
                vector[n] = -above[n] * vector[n + 1]
            for n in range(meet, len(diagonal) - 1):
                vector[n + 1] = -below[n] * vector[n]
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                for other in vectors:
                    vector -= (vector @ other) * other
            new = np.linalg.norm(vector)
            if best is None or new > 2 * best[0]:
                best = new, vector / (new or 1)
            if new > 0.1:
                break
        vectors.append(best[1])
    return np.array(vectors).reshape(len(squares), len(diagonal))


def principal_directions(factor: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues of factor' factor, largest first, and their unit eigenvectors, one a row.

    Values that are zero but for rounding are left out. A vector's largest entry is positive.
    """
    diagonal, upper, right = bidiagonalise(factor)
    squares = squared_singular_values(diagonal, upper)[:most]
    squares = squares[squares > (len(diagonal) * EPS) ** 2 * squares.max(initial=0)]
    vectors = singular_vectors(diagonal, upper, squares) @ right.T
    largest = np.abs(vectors).argmax(axis=1)
    return squares, vectors * np.sign(vectors[np.arange(len(vectors)), largest])[:, None]


# ---------------------------------------------------------------------------
# Whitening a table
# ---------------------------------------------------------------------------


def whole_vectors(vectors: DataFrame, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """``vec_id`` and ``vector``, each component as a whole number; null vectors and those with faulty entries are left out."""
    faulty = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale) + offset)
    return vectors.where("embedding IS NOT NULL").where(~faulty).select("vec_id", whole.alias("vector"))


def _matrix(vectors: pd.Series, width: int, fill: int) -> np.ndarray:
    """One row per vector; entries that a vector lacks are those of a zero."""
    if all(len(vector) == width for vector in vectors):
        return np.stack(vectors.to_list()).astype(np.int64) if len(vectors) else np.zeros((0, width), np.int64)
    rows = np.full((len(vectors), width), fill, dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _column_sums(vectors: DataFrame, width: int, fill: int) -> list[int]:
    """The exact sum of each component."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width, dtype=np.int64)
        for batch in batches:
            total += _matrix(batch["vector"], width, fill).sum(axis=0)
        yield pd.DataFrame({"place": np.arange(width), "total": total})

    rows = vectors.select("vector").mapInPandas(sums, "place int, total long")
    return [r["total"] for r in rows.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]


def _factor_rows(factor: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"place": np.arange(len(factor)), "entries": pd.Series(list(factor), dtype=object)})


def triangular_factor(vectors: DataFrame, sums: list[int], rows: int, fill: int) -> np.ndarray:
    """R of the QR decomposition of all centred vectors. At no time is more than a few factors in one place."""
    width = len(sums)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor, total = np.zeros((0, width)), np.array(sums)
        for batch in batches:
            centred = (_matrix(batch["vector"], width, fill) * rows - total) / rows
            factor = np.linalg.qr(np.concatenate([factor, centred]), mode="r")
        yield _factor_rows(factor)

    def combine(factors: pd.DataFrame) -> pd.DataFrame:
        stacked = np.stack(factors.sort_values(["part", "place"])["entries"].to_list())
        return _factor_rows(np.linalg.qr(stacked, mode="r")).assign(part=factors["part"].iloc[0] // FACTORS)

    schema = "place int, entries array<double>"
    factors = staged(vectors.select("vector").mapInPandas(reduce, schema).withColumn("part", F.spark_partition_id()), "factors")
    while factors.where("part > 0").limit(1).count():
        grouped = factors.groupBy(F.floor(F.col("part") / FACTORS).alias("group"))
        factors = staged(grouped.applyInPandas(combine, f"{schema}, part int"), "factors")
    return np.array([r["entries"] for r in factors.orderBy("place").collect()]).reshape(-1, width)


def _whitener(sums: list[int], rows: int, directions: np.ndarray, fill: int):
    def whiten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, width = np.array(sums), len(sums)
        safe = math.isqrt((1 << 63) // max(1, width)) - 1
        for batch in batches:
            apart = _matrix(batch["vector"], width, fill) * rows - total
            exact = apart if np.abs(apart).max(initial=0) <= safe else apart.astype(object)
            squares = [int(s) if s < 1 << 63 else None for s in (exact * exact).sum(axis=1)]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": pd.array(squares, dtype="Int64"),
                                "whitened": pd.Series(list(apart / rows @ directions.T), dtype=object)})

    return whiten


def _identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened components is from the identity, at most."""
    entry = [F.get("whitened", F.lit(n)) for n in range(components)]
    means = whitened.agg(*[F.avg(x) for x in entry]).first()
    centred = [x - F.lit(mean) for x, mean in zip(entry, means)]
    pairs = [(one, two) for one in range(components) for two in range(one + 1)]
    covariances = whitened.agg(*[F.avg(centred[one] * centred[two]) for one, two in pairs]).first()
    return max(abs(covariance - (one == two)) for covariance, (one, two) in zip(covariances, pairs))


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, fill: int = OFFSET) -> DataFrame:
    """One row per vector and component, for whole-numbered ``vector`` entries.

    Columns: ``vec_id``, ``component`` (from 1, the strongest first), ``n`` (the
    number of vectors), ``deviation`` (the exact squared distance from the mean,
    times n squared; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``. There are fewer
    components if the vectors spread in fewer directions, and no rows if they are
    all equal or there are none. Entries that a shorter vector lacks are ``fill``.
    Repeated rows and rows without an id count and stay.
    """
    spark = vectors.sparkSession
    vectors = staged(vectors.select("vec_id", "vector"), "vectors")
    rows, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    squares = np.zeros(0)
    if width:
        sums = _column_sums(vectors, width, fill)
        factor = triangular_factor(vectors, sums, rows, fill)
        squares, directions = principal_directions(factor, components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not len(squares):
        return spark.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    scaled = directions / np.sqrt(squares / rows)[:, None]
    whitened = staged(vectors.mapInPandas(
        _whitener(sums, rows, scaled, fill), f"vec_id {kind}, deviation long, whitened array<double>"), "whitened")
    shares = squares / (factor ** 2).sum()
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(float(share)) for share in shares]), "place").alias("explained"),
        F.lit(_identity_error(whitened, len(squares))).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components of all of them."""
    return whiten_vectors(whole_vectors(read_table(spark, sf_dir, "embeddings")))
