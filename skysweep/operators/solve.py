"""Per-group solvers that run in a single task, with a distributed fallback for large groups."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, min_by, struct

from skysweep.operators.batches import from_rows
from skysweep.operators.groups import find_oversized_groups, repartition_across_cluster
from skysweep.operators.joins import lookup
from skysweep.schemas import to_ddl
from skysweep.workspace import materialize


def solve_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    local_solver: Callable[[pa.Table], Iterable[tuple]],
    distributed_solver: Callable[[DataFrame], DataFrame],
    task_rows: int,
) -> DataFrame:
    """Solve each group with ``local_solver`` if it has at most ``task_rows`` rows.

    ``local_solver`` returns one or more rows of ``schema``, and the group's keys are prepended to
    each. All larger groups are passed together to ``distributed_solver``, which must solve the
    same problem with joins and aggregates. Either solver always receives complete groups.
    """
    df = materialize(df)
    oversized_keys = find_oversized_groups(df, keys, task_rows)
    if oversized_keys.isEmpty():
        return solve_in_tasks(df, keys, schema, local_solver)
    oversized_results = distributed_solver(
        materialize(lookup(df, oversized_keys, keys, "semi"))
    )
    return solve_in_tasks(
        lookup(df, oversized_keys, keys, "anti"), keys, schema, local_solver
    ).unionByName(oversized_results)


def solve_in_tasks(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    solver: Callable[[pa.Table], Iterable[tuple]],
) -> DataFrame:
    """Apply ``solver`` to groups known to fit in one task, returning their keys and result rows."""
    output_schema = f"{to_ddl(dict(df.select(*keys).dtypes))}, {schema}"

    def solve_group(key: tuple, group: pa.Table) -> pa.Table:
        result_rows = (
            (*(scalar.as_py() for scalar in key), *row) for row in solver(group)
        )
        return pa.Table.from_batches(from_rows(result_rows, output_schema))

    return (
        repartition_across_cluster(df, *keys)
        .groupBy(*keys)
        .applyInArrow(solve_group, output_schema)
    )


def select_uncontested_claimants(
    claims: DataFrame,
    claimant_keys: Sequence[str],
    resource_keys: Sequence[str],
    priority_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the claimants, with their ``rank``, whose rank wins every resource they claim.

    Each resource goes to the rank of its first claim, ordered by ``priority_cols`` and then by
    rank. Winners with different ranks share no resources, so all ranks can proceed in parallel.
    """
    winning_rank = min_by("rank", struct(*priority_cols, "rank"))
    resource_winners = claims.groupBy(*resource_keys).agg(winning_rank.alias("winning"))
    return (
        lookup(claims, resource_winners, resource_keys)
        .groupBy(*claimant_keys, "rank")
        .agg(expr("every(rank = winning) AS leads"))
        .where("leads")
        .drop("leads")
    )
