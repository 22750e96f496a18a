"""Unpenalised logistic regression for many scopes at once.

The fit is damped Newton-Raphson on the log-likelihood with a vanishing
ridge (``RIDGE``) on the standardised coefficients.  The training rows are cached
once as compressed numpy blocks, and each iteration is one pass over them: every task sums,
per scope, the log-likelihood of every trial step length, and the gradient and the
Hessian's upper triangle of the full step; Spark adds those partial sums up by scope
(``Summarizer.sum``).  Rows that train several scopes (cross-validation folds, later
years) are cached once too: each scope standardises a block as it reads it.  Partial sums are taken inside each task, so a scope
holding a third of all rows costs no more than any other and never meets in
one task.  Only per-scope totals (8 + 22 + 253 numbers) reach
the driver, where a 22 x 22 system is solved per scope and the best step
length kept: the same split of work as MLlib's optimiser, but every scope
advances in the same pass, and only a shortened step costs an extra one.

Features are standardised with the scope's training mean and sample standard
deviation, and coefficients are reported on that scale.  A constant feature is
0 after standardisation and keeps coefficient 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, MapType,
                               StringType, StructField, StructType)

from pluvial import spec
from pluvial.operators.features import category_dictionaries, feature_columns, standardized

# A model table of more scopes than this is joined by shuffle instead of broadcast.
MAX_BROADCAST_SCOPES = 50_000

# Relative log-likelihood gain below which a scope counts as converged.
LL_TOL = 1e-12

# Ridge on the standardised, non-intercept coefficients.  Where the likelihood
# has a finite maximum it moves coefficients by about this much relative; where
# a few rows separate the classes (no finite maximum) it makes the optimum
# unique and finite, so the answer no longer depends on the optimiser's path.
RIDGE = 1e-9

# Deviation, relative to the mean, below which a feature counts as constant.
CONSTANT_RTOL = 1e-12

# Step lengths tried along each Newton direction, all in the same pass.
STEP_LENGTHS = (1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.015625, 0.0078125)

# Rows of one cached block; its numbers stay in a core's own cache while they are summed.
BLOCK_ROWS = 2048

# Rows that a task holds back to fill blocks when many scopes alternate.
HELD_ROWS = 1 << 18

# A missing reading in a block; NaN is a value.
MISSING = float(np.finfo(float).min)

MODEL_SCHEMA = StructType([
    StructField("scope", StringType()),
    StructField("dictionaries", ArrayType(MapType(StringType(), IntegerType()))),
    StructField("dict_sizes", ArrayType(IntegerType())),
    StructField("means", ArrayType(DoubleType())),
    StructField("stds", ArrayType(DoubleType())),
    StructField("coefficients", ArrayType(DoubleType())),
    StructField("n_train", LongType()),
    StructField("n_yes", LongType()),
    StructField("iterations", IntegerType()),
])


class ModelFitError(ValueError):
    """A scope cannot be fitted, for example because a class is missing."""


@dataclass
class ScopedLogisticModel:
    """Fitted models, one row per scope, plus the long-form dictionaries."""

    table: DataFrame
    dictionaries: DataFrame | None
    unfitted: dict[str, str] = field(default_factory=dict)
    categoricals: tuple[str, ...] = spec.CATEGORICALS
    numerics: tuple[str, ...] = spec.NUMERIC_FEATURES

    @property
    def terms(self) -> tuple[str, ...]:
        return ("intercept",) + self.categoricals + self.numerics


def softplus(x: Column) -> Column:
    """log(1 + exp(x)) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def linear_score(z: list[Column], coefficients: Column) -> Column:
    out = coefficients[0]
    for i, zi in enumerate(z):
        out = out + coefficients[i + 1] * zi
    return out


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def _with_model_number(df: DataFrame, models: list, by: str = "scope") -> DataFrame:
    """Rows whose scope has a model, with its place in ``models`` as ``_model``; broadcast only below a checked number."""
    table = df.sparkSession.createDataFrame([(m["scope"], i) for i, m in enumerate(models)], "_model_scope string, _model int")
    small = F.broadcast(table) if len(models) <= MAX_BROADCAST_SCOPES else table
    return df.join(small, F.col(by).cast("string") == F.col("_model_scope"), "inner").drop("_model_scope")


class Standardizer:
    """The standardised features of rows that belong to several models, a batch of columns at a time."""

    def __init__(self, models: list, categoricals: Sequence[str]):
        self.means = np.array([m["means"] for m in models], dtype=float)
        self.stds = np.array([m["stds"] for m in models], dtype=float)
        #: Per categorical column its known texts, and each model's index of each; the last is that of other texts.
        self.known, self.indexes = [], []
        for i in range(len(categoricals)):
            texts = sorted({t for m in models for t in m["dictionaries"][i]})
            self.known.append(texts)
            self.indexes.append(np.array([[m["dictionaries"][i].get(t, m["dict_sizes"][i]) for t in [*texts, None]]
                                          for m in models], dtype=float))

    def __call__(self, at: np.ndarray, columns: Sequence[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each feature's standardised values, and where they are missing; ``at`` numbers the rows' models."""
        for i, column in enumerate(columns):
            if i < len(self.known):
                code = pc.fill_null(pc.index_in(column, pa.array(self.known[i], column.type)), len(self.known[i]))
                x, missing = self.indexes[i][at, code.to_numpy(zero_copy_only=False)], False
            else:
                x, missing = column.to_numpy(zero_copy_only=False).astype(float, copy=False), column.is_null().to_numpy(False)
            sd = self.stds[at, i]
            constant = sd <= 0
            z = (x - self.means[at, i]) / np.where(constant, 1.0, sd)
            yield np.where(constant, 0.0, z), missing & ~constant


def training_design(rows: DataFrame, table: DataFrame, n_scopes: int, categoricals: Sequence[str],
                    numerics: Sequence[str]) -> DataFrame:
    """scope, label and the standardised features z0, z1, ... of rows whose scope has a model row."""
    z = standardized(feature_columns(categoricals, numerics))
    small = F.broadcast(table) if n_scopes <= MAX_BROADCAST_SCOPES else table
    return rows.join(small, "scope").select("scope", "label", *[c.alias(f"z{i}") for i, c in enumerate(z)])


@dataclass
class View:
    """How one scope reads raw blocks: each category number's index, fills of missing readings, and standardisation."""

    tables: list[np.ndarray]
    fills: np.ndarray | None
    means: np.ndarray
    stds: np.ndarray

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        x = raw.copy()
        for i, table in enumerate(self.tables):
            x[i] = table[raw[i].astype(int)]
        if self.fills is not None:
            x = np.where(x == MISSING, self.fills[:, None], x)
        constant = self.stds <= 0
        x -= self.means[:, None]
        x /= np.where(constant, 1.0, self.stds)[:, None]
        x[constant] = 0.0
        return x


def fit(train: DataFrame, by: str = "scope", label: str = "label",
        categoricals: Sequence[str] = spec.CATEGORICALS,
        numerics: Sequence[str] = spec.NUMERIC_FEATURES,
        max_iter: int = 50, tol: float = 1e-9, require_all: bool = True,
        expected: Sequence[str] = (), trains: Mapping[str, Sequence[str]] | None = None,
        fills: Mapping[str, Mapping[str, float]] | None = None) -> ScopedLogisticModel:
    """Fit one maximum-likelihood logistic regression per value of ``by``.

    ``train`` holds only training rows, ``label`` is 0.0 or 1.0.  Dictionaries
    and standardisation come from those rows.  A scope without both classes is
    an error when ``require_all`` is true, else it is left unfitted and listed
    in ``unfitted``; so is a scope of ``expected`` that has no rows.  With a
    ``max_iter`` of 0 only dictionaries, statistics and base rates are taken.

    Where rows train other scopes than their own, ``trains`` names those of each
    value of ``by``; no row is repeated for it.  ``fills`` has each scope's values
    for missing numbers.
    """
    spark = train.sparkSession
    categoricals, numerics = tuple(categoricals), tuple(numerics)
    rows = train.select(F.col(by).cast("string").alias("scope"), F.col(label).cast("double").alias("label"),
                        *categoricals, *numerics)

    # Numeric statistics in one grouped pass; the category indexes' statistics
    # follow exactly from the dictionary counts, so no join is needed here.
    stats = rows.groupBy("scope").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("n_yes"),
        *[f(c).alias(f"{n}{i}") for i, c in enumerate(numerics)
          for n, f in (("n", F.count), ("m", F.avg), ("s", F.stddev_samp))],
    ).collect()
    trains = {r["scope"]: [r["scope"]] for r in stats} if trains is None else trains
    # Size: scopes x distinct category values.
    counts = category_dictionaries(rows, categoricals, ("scope",)).collect() if categoricals else []
    dict_rows = _scope_dictionaries(counts, trains)
    maps: dict[str, dict[str, dict[str, int]]] = {}
    for r in dict_rows:
        maps.setdefault(r["scope"], {}).setdefault(r["column_name"], {})[r["value"]] = r["category_index"]

    d = len(categoricals) + len(numerics)
    moments = _category_moments(dict_rows, categoricals)
    info = {}
    unfitted: dict[str, str] = {}
    parts: dict[str, list] = {}
    for r in stats:
        for s in trains.get(r["scope"], ()):
            parts.setdefault(s, []).append(r)
    for s, own in parts.items():
        n, n_yes = sum(int(r["n"]) for r in own), sum(int(r["n_yes"] or 0) for r in own)
        if n_yes == 0 or n_yes == n:
            unfitted[s] = "training rows lack one of the classes"
            continue
        both = [moments[(s, c)] for c in categoricals]
        both += [_merged_moments([(r[f"n{i}"], r[f"m{i}"], r[f"s{i}"]) for r in own], n, fills[s][c] if fills else None)
                 for i, c in enumerate(numerics)]
        means, stds = [m for m, _ in both], [sd for _, sd in both]
        # A column that is constant in the scope can show a rounding-level deviation;
        # standardising it would turn rounding noise into a feature.
        stds = [0.0 if sd <= CONSTANT_RTOL * max(1.0, abs(m)) else sd for m, sd in zip(means, stds)]
        info[s] = (n, n_yes, means, stds)
    unfitted |= {s: "no training rows" for s in expected if s not in info and s not in unfitted}
    if unfitted and require_all:
        raise ModelFitError("cannot fit a model: " + "; ".join(f"{s!r}: {m}" for s, m in unfitted.items()))
    if not info:
        if require_all:
            raise ModelFitError("cannot fit a model: no training rows")

    fit_scopes = sorted(info)
    # Blocks hold categories by numbers that all scopes share; null has the last one.
    values = [sorted({r["value"] for r in counts if r["column_name"] == c}) for c in categoricals]
    design = pack(rows, values).persist()
    views = {}
    for s in fit_scopes:
        own = [maps[s].get(c, {}) for c in categoricals]
        filled = np.array([0.0] * len(categoricals) + [fills[s][c] for c in numerics]) if fills else None
        views[s] = View([np.array([m.get(v, len(m)) for v in [*vs, None]], dtype=float) for m, vs in zip(own, values)],
                        filled, np.array(info[s][2]), np.array(info[s][3]))

    def sums_at(candidates: dict[str, list[np.ndarray]]) -> dict:
        return newton_sums(design, candidates, d, trains=trains, views=views)

    # Start from the intercept-only optimum: the log-odds of the scope's base rate.
    coef = {s: np.zeros(d + 1) for s in fit_scopes}
    for s in fit_scopes:
        n, n_yes = info[s][0], info[s][1]
        coef[s][0] = float(np.log(n_yes / (n - n_yes)))
    iterations = {s: 0 for s in fit_scopes}
    penalty = np.full(d + 1, RIDGE)
    penalty[0] = 0.0

    def cost(w: np.ndarray) -> float:
        return 0.5 * float(np.sum(penalty * w * w))

    def state_at(w: np.ndarray, sums: tuple) -> tuple:
        lls, ((g, h), *_) = sums
        return float(lls[0]) - cost(w), g - penalty * w, h + np.diag(penalty)

    try:
        first = sums_at({s: [coef[s]] for s in fit_scopes}) if max_iter else {}
        state = {s: state_at(coef[s], v) for s, v in first.items()}
        active = set(fit_scopes)
        for _ in range(max_iter):
            if not active:
                break
            candidates, steps = {}, {}
            for s in active:
                _, g, h = state[s]
                steps[s] = _newton_step(g, h)
                candidates[s] = [coef[s] + t * steps[s] for t in STEP_LENGTHS]
            raw = sums_at(candidates)
            shortened = {}
            for s in list(active):
                iterations[s] += 1
                ll_now = state[s][0]
                reached = [float(ll) - cost(w) for w, ll in zip(candidates[s], raw[s][0])]
                best = int(np.argmax(reached))
                if reached[best] < ll_now:
                    active.discard(s)  # no step length improves: at the optimum
                    continue
                coef[s] = candidates[s][best]
                moved = STEP_LENGTHS[best] * np.max(np.abs(steps[s]))
                # Stop when the step or the objective's gain is negligible.
                if moved < tol * max(1.0, float(np.max(np.abs(coef[s])))) \
                        or reached[best] - ll_now < LL_TOL * max(1.0, abs(ll_now)):
                    active.discard(s)
                elif best:
                    shortened[s] = [coef[s]]
                else:
                    state[s] = state_at(coef[s], raw[s])
            if shortened:  # the slopes were taken at the full step
                state |= {s: state_at(coef[s], v) for s, v in sums_at(shortened).items()}
    finally:
        design.unpersist()

    table = _model_frame(spark, [
        (s, [maps[s].get(c, {}) for c in categoricals], [len(maps[s].get(c, {})) for c in categoricals],
         info[s][2], info[s][3], [float(v) for v in coef[s]], info[s][0], info[s][1], iterations[s])
        for s in fit_scopes])
    return ScopedLogisticModel(table=table, dictionaries=_dict_frame(spark, dict_rows),
                               unfitted=unfitted, categoricals=categoricals, numerics=numerics)


def _scope_dictionaries(counts: list, trains: Mapping[str, Sequence[str]]) -> list[dict]:
    """The dictionary rows of every scope, from the counts of the rows that train it."""
    totals: dict[tuple[str, str], dict[str, int]] = {}
    for r in counts:
        for s in trains.get(r["scope"], ()):
            own = totals.setdefault((s, r["column_name"]), {})
            own[r["value"]] = own.get(r["value"], 0) + r["n_train"]
    return [{"scope": s, "column_name": c, "value": v, "n_train": n, "category_index": i}
            for (s, c), own in totals.items()
            for i, (v, n) in enumerate(sorted(own.items(), key=lambda kv: (-kv[1], kv[0])))]


def _merged_moments(parts: list[tuple], n: int, fill: float | None) -> tuple[float, float]:
    """Mean and sample standard deviation of ``n`` numbers given as parts (count, mean, deviation), the rest being ``fill``."""
    known = [(k, m, (k - 1) * sd * sd if k > 1 else 0.0) for k, m, sd in parts if k]
    if fill is not None and (missing := n - sum(k for k, _, _ in known)):
        known.append((missing, fill, 0.0))
    total, mean, squares = known[0]
    for k, m, q in known[1:]:
        apart = m - mean
        squares += q + apart * apart * total * k / (total + k)
        mean += apart * k / (total + k)
        total += k
    return mean, float(np.sqrt(squares / (total - 1))) if total > 1 else 0.0


def _category_moments(dict_rows: list, categoricals: Sequence[str]) -> dict:
    """Mean and sample standard deviation of each category index, from the dictionary counts.

    With counts n_v of index i_v: mean = S1 / N and variance =
    (N * S2 - S1^2) / (N * (N - 1)), where S1 and S2 sum n_v i_v and n_v i_v^2;
    the sums are exact integers.
    """
    sums: dict[tuple[str, str], list[int]] = {}
    for r in dict_rows:
        acc = sums.setdefault((r["scope"], r["column_name"]), [0, 0, 0])
        n, i = int(r["n_train"]), int(r["category_index"])
        acc[0] += n
        acc[1] += n * i
        acc[2] += n * i * i
    out = {}
    for key, (n, s1, s2) in sums.items():
        mean = s1 / n
        std = float(np.sqrt((n * s2 - s1 * s1) / (n * (n - 1)))) if n > 1 else 0.0
        out[key] = (mean, std)
    return out


def _model_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def _dict_frame(spark: SparkSession, rows: list) -> DataFrame:
    schema = StructType([StructField("scope", StringType()), StructField("column_name", StringType()),
                         StructField("value", StringType()), StructField("n_train", LongType()),
                         StructField("category_index", IntegerType())])
    return spark.createDataFrame([(r["scope"], r["column_name"], r["value"], r["n_train"],
                                   r["category_index"]) for r in rows], schema)


def pack(design: DataFrame, categories: Sequence[Sequence[str]] = ()) -> DataFrame:
    """The rows of a design as compressed blocks of up to ``BLOCK_ROWS``, each of one scope.

    ``design`` has scope, label and the features, first one text column for each of ``categories``,
    whose texts are stored by their places there.
    """
    def blocks(held: dict[str, list[np.ndarray]]):
        codec = pa.Codec("lz4")
        for scope, parts in held.items():
            values = np.concatenate(parts, axis=1)
            for at in range(0, values.shape[1], BLOCK_ROWS):
                block = np.ascontiguousarray(values[:, at:at + BLOCK_ROWS])
                yield pa.RecordBatch.from_pydict({"scope": [scope], "n": pa.array([block.shape[1]], pa.int32()),
                                                  "block": [codec.compress(block, asbytes=True)]})

    def run(batches):
        held: dict[str, list[np.ndarray]] = {}
        n = 0
        for batch in batches:
            scopes = batch.column(0).dictionary_encode()
            at = scopes.indices.to_numpy(zero_copy_only=False)
            label, *features = batch.columns[1:]
            texts, numbers = features[:len(categories)], features[len(categories):]
            values = np.stack([c.to_numpy(zero_copy_only=False).astype(float, copy=False) for c in (
                label, *[pc.fill_null(pc.index_in(t, pa.array(known, t.type)), len(known)) for t, known in zip(texts, categories)],
                *[pc.fill_null(c.cast(pa.float64()), MISSING) for c in numbers])])
            order = np.argsort(at, kind="stable")
            ends = np.cumsum(np.bincount(at, minlength=len(scopes.dictionary)))[:-1]
            for scope, own in zip(scopes.dictionary.to_pylist(), np.split(order, ends)):
                held.setdefault(scope, []).append(values[:, own])
            n += len(at)
            if n >= HELD_ROWS:
                yield from blocks(held)
                held, n = {}, 0
        yield from blocks(held)

    return design.where(F.col("scope").isNotNull()).mapInArrow(run, "scope string, n int, block binary")


def _partial_sums(candidates: dict[str, list[np.ndarray]], d: int, points: int, trains: Mapping[str, Sequence[str]] | None,
                  views: Mapping[str, View] | None):
    """Per-partition function: log-likelihood of every candidate, gradient and Hessian of the first ``points``.

    Works on packed blocks with numpy and yields one partial sum per scope for
    the whole partition; Spark adds the partials up.
    """
    upper = np.triu_indices(d + 1)
    columns = {s: np.stack(ws) for s, ws in candidates.items()}
    views = {s: v for s, v in views.items() if s in columns} if views else {}

    def run(batches):
        codec = pa.Codec("lz4")
        acc: dict[str, np.ndarray] = {}
        for pdf in batches:
            for part, n, data in zip(pdf["scope"], pdf["n"], pdf["block"]):
                scopes = [s for s in ([part] if trains is None else trains.get(part, ())) if s in columns]
                if not scopes:
                    continue
                values = np.frombuffer(codec.decompress(data, decompressed_size=8 * n * (d + 1))).reshape(d + 1, n)
                y = values[0]
                x = np.ones((d + 1, n))
                for scope in scopes:
                    x[1:] = views[scope](values[1:]) if scope in views else values[1:]
                    eta = columns[scope] @ x
                    sums = [eta @ y - np.logaddexp(0.0, eta).sum(axis=1)]
                    for k in range(min(points, len(eta))):
                        p = 0.5 * (1.0 + np.tanh(0.5 * eta[k]))
                        sums += [x @ (y - p), ((x * (p * (1.0 - p))) @ x.T)[upper]]
                    acc[scope] = acc.get(scope, 0.0) + np.concatenate(sums)
        if acc:
            yield pd.DataFrame({"scope": list(acc), "v": [v.tolist() for v in acc.values()]})

    return run


def newton_sums(design: DataFrame, candidates: dict[str, list[np.ndarray]], d: int, points: int = 1,
                trains: Mapping[str, Sequence[str]] | None = None, views: Mapping[str, View] | None = None,
                ) -> dict[str, tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """One pass over a packed design: per scope every candidate's log-likelihood, and the first ones' gradient and Hessian.

    ``trains`` names the scopes that use a block's rows, by default its own;
    ``views`` standardises raw blocks for each scope.
    """
    parts = design.mapInPandas(_partial_sums(candidates, d, points, trains, views), "scope string, v array<double>")
    totals = parts.withColumn("v", array_to_vector("v")).groupBy("scope").agg(Summarizer.sum(F.col("v")).alias("v")).collect()
    upper = np.triu_indices(d + 1)
    out = {}
    for row in totals:
        n = len(candidates[row["scope"]])
        lls, rest = np.split(row["v"].toArray(), [n])
        slopes = []
        for part in np.split(rest, min(points, n)):
            h = np.zeros((d + 1, d + 1))
            h[upper] = part[d + 1:]
            slopes.append((part[:d + 1], h + np.triu(h, 1).T))
        out[row["scope"]] = lls, slopes
    return out


def _newton_step(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Solve H step = g, leaving directions without curvature (constant features) at 0."""
    h = h.copy()
    dead = np.abs(np.diag(h)) < 1e-12
    h[dead, :] = 0.0
    h[:, dead] = 0.0
    h[dead, dead] = 1.0
    g = np.where(dead, 0.0, g)
    try:
        return np.linalg.solve(h, g)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(h, g, rcond=None)[0]


def score(model: ScopedLogisticModel, df: DataFrame, by: str = "scope",
          name: str = "probability", linear: str | None = None) -> DataFrame:
    """Add the Yes probability, and the linear score where named, to every row of a fitted scope.

    Features are encoded, standardised and summed in numpy, a batch of rows at a
    time, each row by its own scope's model.  Rows of scopes without a model are dropped.
    """
    models = model.table.select("scope", "dictionaries", "dict_sizes", "means", "stds", "coefficients").collect()
    standardize = Standardizer(models, model.categoricals)
    coefficients = np.array([m["coefficients"] for m in models], dtype=float)

    @F.arrow_udf("double")
    def linear_of(at: pa.Array, *features: pa.Array) -> pa.Array:
        own = at.to_numpy()
        eta, unknown = coefficients[own, 0], np.zeros(len(own), dtype=bool)
        for i, (z, missing) in enumerate(standardize(own, features)):
            eta = eta + coefficients[own, i + 1] * z
            unknown |= missing
        return pa.array(eta, mask=unknown)

    eta = linear_of("_model", *model.categoricals, *[F.col(c).cast("double") for c in model.numerics])
    scored = _with_model_number(df, models, by).withColumn("_eta", eta)
    added = {name: sigmoid(F.col("_eta"))} | ({linear: F.col("_eta")} if linear else {})
    return scored.withColumns(added).drop("_model", "_eta")


def coefficient_rows(model: ScopedLogisticModel) -> DataFrame:
    """Long form: scope, position (0 is the intercept), term, coefficient."""
    terms = F.array(*[F.lit(t) for t in model.terms])
    return model.table.select("scope", F.posexplode("coefficients").alias("position", "coefficient"),
                              terms.alias("_terms")) \
        .select("scope", F.col("position").cast("int"), F.col("_terms")[F.col("position")].alias("term"),
                "coefficient")


def standardization_rows(model: ScopedLogisticModel) -> DataFrame:
    """Long form: scope, position (1-based), feature, mean, stddev."""
    names = F.array(*[F.lit(t) for t in model.categoricals + model.numerics])
    return model.table.select("scope", F.posexplode("means").alias("i", "mean"), "stds",
                              names.alias("_names")) \
        .select("scope", (F.col("i") + 1).cast("int").alias("position"),
                F.col("_names")[F.col("i")].alias("feature"), "mean",
                F.col("stds")[F.col("i")].alias("stddev"))
