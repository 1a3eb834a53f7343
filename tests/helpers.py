"""Test helpers for building input tables, querying them with DuckDB and comparing results."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from kinfold.cli import discover_jobs
from kinfold.operators.features import CORE_FEATURE_SET
from kinfold.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def make_passenger(passenger_id, **fields):
    """Build a passenger record with a unique surname and ticket; ``fields`` override the defaults."""
    defaults = {
        "survived": 0,
        "pclass": 3,
        "full_name": f"Name{passenger_id}, Mr. Given",
        "sex": "male",
        "age": 30.0,
        "sibsp": 0,
        "parch": 0,
        "ticket": f"T{passenger_id}",
        "fare": 10.0,
        "embarked": "S",
    }
    return defaults | {"passenger_id": passenger_id} | fields


def append_rows(data_dir, **tables):
    """Append a Parquet file of rows (dicts, or tuples in column order) to each table and return the directory."""
    for name, rows in tables.items():
        column_types = dict(
            column.split() for column in TABLE_SCHEMAS[name].split(", ")
        )
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        records = [
            row if isinstance(row, dict) else dict(zip(column_types, row, strict=True))
            for row in rows
        ]
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql, **overrides):
    """Run ``sql`` in DuckDB over the tables in ``data_dir``; ``overrides`` substitutes Arrow or pandas tables by name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - overrides.keys():
            if Path(f"{data_dir}/{name}.parquet").exists():
                connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        for name, table in overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def find_jobs_with_sql():
    """Map job names to ``(job, query)`` for jobs with a same-named query in their sibling ``*_sql`` module."""
    jobs_with_sql = {}
    for name, job in discover_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            query = getattr(
                importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
            )
            if query:
                jobs_with_sql[name] = (job, query)
    return jobs_with_sql


def assert_same_rows(result_df, expected):
    """Assert that a Spark DataFrame has the same columns, types and rows as the Arrow table ``expected``."""
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def collect_by_id(df, *columns):
    """Collect ``columns`` into a dict keyed by passenger id, with scalar values for one column and tuples otherwise."""
    rows = df.select("passenger_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_csv(csv_dir):
    return pd.concat(
        [pd.read_csv(part) for part in sorted(Path(csv_dir).glob("part-*"))],
        ignore_index=True,
    )


def read_report(output_dir):
    parts = sorted((Path(output_dir) / "report").glob("part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts).splitlines()


def to_pandas_by_id(result):
    """Convert a result with one row per passenger to a pandas DataFrame, indexed and sorted by id."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return (
        table.to_pandas().set_index("passenger_id", verify_integrity=True).sort_index()
    )


def fit_logistic(inputs, labels, cost):
    """Fit L2-regularized logistic regression in NumPy and return a function that predicts probabilities."""
    design_matrix = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.diag([1.0] * (design_matrix.shape[1] - 1) + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            cost * (design_matrix.T * probs * (1 - probs)) @ design_matrix + penalty
        )
        weights -= np.linalg.solve(
            hessian,
            cost * design_matrix.T @ (probs - np.asarray(labels)) + penalty @ weights,
        )
    return lambda rows: 1 / (1 + np.exp(-np.asarray(rows) @ weights[:-1] - weights[-1]))


def predict_logistic_probs(
    pdf, train_mask, features=CORE_FEATURE_SET, cost=0.5, unscaled=()
):
    """Fit logistic regression on the rows selected by ``train_mask`` and return probabilities for all of ``pdf``."""
    numeric = pdf[features.without(*unscaled).numeric]
    scaled = (numeric - numeric[train_mask].mean()) / numeric[train_mask].std(
        ddof=0
    ).replace(0, 1)
    one_hot = pd.get_dummies(pdf[features.categorical], dtype=float)
    inputs = (
        pdf[features.numeric]
        .assign(**scaled.fillna(0))
        .join(one_hot.loc[:, one_hot[train_mask].any()])
    )
    return pd.Series(
        fit_logistic(inputs[train_mask], pdf.survived[train_mask], cost)(inputs),
        pdf.index,
    )


def iter_stored_splits(pdf):
    """Yield ``(repeat, fold, train_mask, score_mask)`` for each repeat and fold in the ``folds`` column."""
    for repeat in range(3):
        folds = pdf.folds.str[repeat]
        for fold in range(5):
            yield repeat, fold, folds.notna() & (folds != fold), (folds == fold) | (
                pdf.split == "test"
            )


def cross_val_predict(pdf, predict_fn):
    """Average ``predict_fn(pdf, train_mask)`` per passenger over the stored splits that score that passenger."""
    return (
        pd.concat(
            predict_fn(pdf, train_mask)[score_mask]
            for *_, train_mask, score_mask in iter_stored_splits(pdf)
        )
        .groupby(level=0)
        .mean()
    )


def _sorted_rows(table):
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: repr([row[name] for name in sort_columns])
    )


def _values_equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
