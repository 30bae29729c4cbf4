"""Helpers for testing the corpus operators against pure-Python reference implementations."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from halfstar.llm.shingles import Similarity
from halfstar.llm.tables import SCHEMAS
from tests.llm.made_up import id_order
from tests.support import get_physical_plan


def count_rows(df: DataFrame) -> Counter:
    """Collect the rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[*columns])
            .to_pydict()
            .values()
        )
    )


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the corpus tables and return the result as an Arrow table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(query).to_arrow_table()


def _shingles(text: str | None, n_words: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_jaccard_components(rows, similarity: Similarity) -> list[tuple]:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each row, using all-pairs Jaccard similarity."""
    shingle_sets = [_shingles(text, similarity.n_words) for _, text in rows]
    neighbours = defaultdict(set)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 100 * min(len(left), len(right)) >= similarity.percent * max(
            len(left), len(right), 1
        ):
            n_common = len(left & right)
            if 100 * n_common >= similarity.percent * (
                len(left) + len(right) - n_common
            ):
                neighbours[i].add(j)
                neighbours[j].add(i)
    components = {}
    for root in sorted(range(len(rows)), key=lambda node: id_order(rows[node][0])):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = rows[root][0]
                stack += neighbours[node]
    return [
        (row[0], len(shingle_sets[node]), components[node], len(neighbours[node]))
        for node, row in enumerate(rows)
    ]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan uses Python workers."""
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_after_last_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of an executor")

    return df.mapInArrow(fail_after_last_batch, df.schema)
