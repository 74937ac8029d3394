"""Run user-supplied SQL against the unified ledger.

Non-query statements are rejected before execution. This guards against mistakes but does not replace access control:
a query can still read anything the session can read.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length

from duebook.errors import RejectedQueryError
from duebook.functions.money import total
from duebook.operators.frames import constant_table
from duebook.threads import SparkThreads

log = logging.getLogger(__name__)

LEDGER_VIEW = "ledger"
MAX_CONCURRENT_QUERIES = 4

_METRICS_SCHEMA = (
    "status string, result_rows bigint, critical_alerts bigint, "
    "total_outstanding decimal(38,2), total_net_profit decimal(38,2)"
)

_QUOTED_OR_COMMENT = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
)
_IN_SUBQUERY = re.compile(
    rf"{_QUOTED_OR_COMMENT}|(?P<start>\bin\s*\(\s*select\s)", re.DOTALL | re.IGNORECASE
)

# Plan nodes that run an external script (TRANSFORM ... USING 'script') or call Java methods by reflection.
_CODE_EXECUTION_NODES = {
    "ScriptTransformation",
    "CallMethodViaReflection",
    "TryReflect",
}

# SQLSTATE classes for query errors: unsupported feature, cardinality, data, syntax or name resolution, user-raised.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "P0")


def register_ledger(accounts: DataFrame) -> None:
    """Register the accounts as the ``ledger`` temp view, replacing any existing one."""
    accounts.createOrReplaceTempView(LEDGER_VIEW)


def query_ledger(
    spark: SparkSession, sql: str | None, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Return one query's lazy result with ``:name`` parameters bound. Raise ``RejectedQueryError`` for anything else."""
    if not sql or not sql.strip():
        raise RejectedQueryError("there is no SQL")
    arguments = dict(parameters or {})
    with refusing_faults():
        # DESCRIBE QUERY accepts exactly one query, so this validates the SQL without executing it.
        spark.sql(f"DESCRIBE QUERY\n{sql}", arguments)
        result = spark.sql(_with_skew_hints(sql), arguments)
    if _CODE_EXECUTION_NODES & _get_plan_node_types(result):
        raise RejectedQueryError("queries may not run scripts or Java methods")
    return result


def apply_view(accounts: DataFrame, view: str | None) -> DataFrame:
    """Register the accounts as ``ledger`` and run the ``view`` query. Return them unchanged if ``view`` is None."""
    if view is None:
        return accounts
    register_ledger(accounts)
    return query_ledger(accounts.sparkSession, view)


def rename_columns_by_position(result: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the result with positional column aliases, and a map from each lowercased name to its first alias.

    User queries may produce duplicate column names or names containing special characters.
    """
    aliases = [f"c{position}" for position in range(len(result.columns))]
    return result.toDF(*aliases), {
        name.lower(): alias
        for name, alias in reversed(list(zip(result.columns, aliases)))
    }


@contextmanager
def refusing_faults() -> Iterator[None]:
    """Re-raise errors caused by the query as ``RejectedQueryError``. Cluster failures propagate unchanged."""
    try:
        yield
    except PySparkException as error:
        raise RejectedQueryError(str(error).strip().partition("\n")[0]) from error
    except Py4JJavaError as error:
        cause = error.java_exception
        is_spark_error = is_instance_of(
            SparkContext._gateway, cause, "org.apache.spark.SparkThrowable"
        )
        if is_spark_error and (cause.getSqlState() or "").startswith(
            _QUERY_ERROR_SQLSTATE_CLASSES
        ):
            raise RejectedQueryError(cause.getMessage().partition("\n")[0]) from error
        raise


def compute_saved_query_metrics(
    saved_queries: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Run each saved query against the accounts and return its status and summary metrics."""

    def compute_metrics(result: DataFrame) -> list[tuple]:
        aggregates = {
            "critical_alert": lambda column: count_if(col(column).try_cast("boolean")),
            "remaining_balance": total,
            "net_profit": total,
        }
        return [("ok", *collect_query_metrics(result, aggregates))]

    return map_saved_queries(
        saved_queries,
        accounts,
        compute_metrics,
        _METRICS_SCHEMA,
        [("refused", None, None, None, None)],
    )


def map_saved_queries(
    saved_queries: DataFrame,
    accounts: DataFrame,
    summarise: Callable[[DataFrame], Sequence[tuple]],
    schema: str,
    fallback_rows: Sequence[tuple] = (),
) -> DataFrame:
    """Apply ``summarise`` to each saved query's result and return the summary rows by ``query_id``.

    A rejected query yields ``fallback_rows`` and does not stop the others. Only the SQL strings and summary rows
    are collected to the driver. Identical SQL strings run once.
    """
    spark = accounts.sparkSession
    register_ledger(accounts)

    def run_query(sql: str | None) -> list[tuple]:
        try:
            with refusing_faults():
                rows = summarise(query_ledger(spark, sql))
        except RejectedQueryError as error:
            log.warning("refused saved query %r: %s", sql, error)
            rows = fallback_rows
        return [(sql, *row) for row in rows]

    sql_texts = [
        row.sql_text for row in saved_queries.select("sql_text").distinct().collect()
    ]
    with SparkThreads(spark, MAX_CONCURRENT_QUERIES) as pool:
        summaries = constant_table(
            spark, chain(*pool.map(run_query, sql_texts)), f"sql_text string, {schema}"
        )
    join_condition = saved_queries["sql_text"].eqNullSafe(summaries["sql_text"])
    return saved_queries.join(summaries, join_condition).select(
        "query_id", *summaries.columns[1:]
    )


def collect_query_metrics(
    result: DataFrame, aggregates: Mapping[str, Callable[[str], Column]]
) -> tuple:
    """Collect the result's row count, followed by each named column's aggregate (None if the column is missing).

    Column pruning would hide errors in unused expressions, so this also forces evaluation of every computed column.
    """
    renamed, aliases = rename_columns_by_position(result)
    metrics = [
        aggregate(aliases[name]) if name in aliases else lit(None)
        for name, aggregate in aggregates.items()
    ]
    computed_columns = [
        column
        for column, is_source in zip(renamed.columns, _get_source_column_mask(result))
        if not is_source
    ]
    force_eval_exprs = [
        F.max(octet_length(col(column).cast("string"))) for column in computed_columns
    ]
    return renamed.agg(count("*"), *metrics, *force_eval_exprs).first()[
        : 1 + len(metrics)
    ]


def _with_skew_hints(sql: str) -> str:
    """Add a ``REPARTITION`` hint to each ``IN (SELECT ...)`` subquery. This does not change the result.

    Without the hint, Spark adds no shuffle between the join and a subquery grouped by the join key. AQE then cannot
    detect that the subquery is small enough to broadcast, or split a partition skewed by a hot debtor key.
    """
    return _IN_SUBQUERY.sub(
        lambda match: f"{match[0]}/*+ REPARTITION */ " if match["start"] else match[0],
        sql,
    )


def _get_plan_node_types(result: DataFrame) -> set[str]:
    """Return the operator and expression types in the analyzed plan and its subqueries, regardless of SQL syntax."""
    return set(
        re.findall(
            r'"class":"[\w.]*\.(\w+)"', result._jdf.queryExecution().analyzed().toJSON()
        )
    )


def _get_source_column_mask(result: DataFrame) -> list[bool]:
    """Return whether each column comes directly from a source table.

    All values are False if the plan contains a union, whose output attributes reflect only its first child.
    """
    plan = result._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    output = plan.output()
    has_union = "Union" in _get_plan_node_types(result)
    tables = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    columns = map(output.apply, range(output.size()))
    return [
        not has_union and any(table.outputSet().contains(column) for table in tables)
        for column in columns
    ]
