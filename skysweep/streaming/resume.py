"""Skew-tolerant per-capture state that persists across micro-batches.

Grouping a stream by capture would send all rows of a hot capture to one task. Instead, each block
of sequence numbers is first reduced to the few rows that determine its final state. Only those
rows reach the stateful operator, which applies them in order and emits the initial state (resume
point) of every block. Blocks are then independent and can be processed in parallel.

Batches must arrive in ``seq`` order for each capture; rows within a batch may be in any order.
"""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import first, struct
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skysweep.operators.ordered import seq_block

BLOCK_KEYS = ("capture_id", "block")

_SQL_TYPES = {int: "long", float: "double", bool: "boolean"}


@dataclass
class CaptureState(ABC):
    """Base class for per-capture streaming state. Subclasses add fields with initial values."""

    last_seq: int = -(2**63)

    @staticmethod
    @abstractmethod
    def inputs() -> dict[str, Column]:
        """Return the non-null columns whose values are passed to ``decisive`` and ``advance``."""

    @staticmethod
    @abstractmethod
    def decisive(*inputs: np.ndarray) -> Iterable[int]:
        """Return the indices of the rows in a sorted block that determine its final state."""

    @abstractmethod
    def advance(self, seq: int, *inputs: object) -> None:
        """Update the state with the capture's next row."""


def with_resume_points(stream: DataFrame, state_cls: type[CaptureState]) -> DataFrame:
    """Add a ``block`` column, plus one extra row per block with its initial state in ``resume``."""
    inputs = state_cls.inputs()
    state_fields = [field.name for field in fields(state_cls)]
    state_schema = ", ".join(
        f"{f.name} {_SQL_TYPES[f.type]}" for f in fields(state_cls)
    )
    columns = ["block", "seq", *inputs]

    def reduce_block(block: pa.Table) -> pa.Table:
        _, sorted_indices = np.unique(block["seq"].to_numpy(), return_index=True)
        required_indices = state_cls.decisive(
            *(block[name].to_numpy()[sorted_indices] for name in columns[2:])
        )
        return block.take(sorted_indices[[*required_indices, -1]])

    def update_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], group_state: GroupState
    ) -> Iterator:
        state = state_cls(*group_state.get) if group_state.exists else state_cls()
        rows = sorted(
            row
            for pdf in pdfs
            for row in zip(*(pdf[name].tolist() for name in columns))
        )
        resume_points = []
        for block, block_rows in itertools.groupby(rows, itemgetter(0)):
            resume_points.append((*key, block, *vars(state).values()))
            for _, seq, *values in block_rows:
                if seq > state.last_seq:
                    state.advance(seq, *values)
                    state.last_seq = seq
        group_state.update(tuple(vars(state).values()))
        yield pd.DataFrame(resume_points, columns=[*BLOCK_KEYS, *state_fields])

    df = stream.withColumn("block", seq_block())
    inputs_df = df.select(
        *BLOCK_KEYS, "seq", *(column.alias(name) for name, column in inputs.items())
    )
    resume_points_df = (
        inputs_df.groupBy(*BLOCK_KEYS)
        .applyInArrow(reduce_block, inputs_df.schema.toNullable())
        .groupBy("capture_id")
        .applyInPandasWithState(
            update_state,
            f"capture_id string, block long, {state_schema}",
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(*BLOCK_KEYS, struct(*state_fields).alias("resume"))
    )
    return df.unionByName(resume_points_df, allowMissingColumns=True)


def attach_resume_state(batch: DataFrame) -> DataFrame:
    """Copy each block's ``resume`` state onto its data rows and drop the resume point rows."""
    block_state = first("resume").over(
        block_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return batch.withColumn("resume", block_state).where("seq IS NOT NULL")


def block_window() -> WindowSpec:
    """Return a per-block window ordered by ``seq``. The resume point's null ``seq`` sorts first."""
    return Window.partitionBy(*BLOCK_KEYS).orderBy("seq")
