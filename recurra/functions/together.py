"""Training loops over rows that tasks keep, adding up one small array per step."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

#: Rows that one task of a training loop holds at most. So few rows are trained on within a
#: single task, which is faster up to about this size; with more, each step is a Spark job over all tasks.
ROWS_PER_TASK = 500_000
#: Changes to the rows of several tasks that are made anew at each step before their outcome is kept.
PENDING_CHANGES = 12


class OneTask:
    """The rows of a small training run, in the task that runs the loop."""

    def __init__(self, rows: np.ndarray):
        self.rows: Any = rows

    def total(self, part: Callable, *args) -> Any:
        """``part(rows, *args)`` over all rows."""
        return part(self.rows, *args)

    def change(self, step: Callable, *args) -> None:
        """Go on with ``step(rows, *args)`` in place of the rows."""
        self.rows = step(self.rows, *args)


class ManyTasks:
    """Rows dealt to tasks and kept by the executors, with the methods of :class:`OneTask`.

    Every total is one Spark job, which adds up the arrays of the tasks.
    """

    def __init__(self, rows: RDD):
        self.rows, self.changes, self.outdated = rows.persist(StorageLevel.MEMORY_AND_DISK), [], []

    def _changed(self) -> RDD:
        changes = tuple(self.changes)

        def apply(rows):
            for step, args in changes:
                rows = step(rows, *args)
            return rows

        return self.rows.map(apply)

    def total(self, part: Callable, *args) -> np.ndarray:
        parts = self._changed().map(lambda rows: part(rows, *args)).collect()
        while self.outdated:  # the job has stored what came after them
            self.outdated.pop().unpersist()
        return sum(parts)

    def change(self, step: Callable, *args) -> None:
        self.changes.append((step, args))
        if len(self.changes) == PENDING_CHANGES:
            self.outdated.append(self.rows)
            self.rows, self.changes = self._changed().persist(StorageLevel.MEMORY_AND_DISK), []

    def release(self) -> None:
        for rows in (self.rows, *self.outdated):
            rows.unpersist()


Training = OneTask | ManyTasks


def train(rows: DataFrame, n_rows: int, loop: Callable[[Training], np.ndarray], rows_per_task: int = ROWS_PER_TASK) -> np.ndarray:
    """Run ``loop(training)`` over the rows of a frame of doubles and return its result, a two-dimensional array.

    The loop sees the rows only through the functions it hands to ``training.total`` and
    ``training.change``. Each gets an array of one task's rows, or what the changes made of it.
    """
    width = len(rows.columns)

    def values(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        parts = [np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches if b.num_rows]
        return np.concatenate(parts) if parts else np.zeros((0, width))

    if n_rows <= rows_per_task:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays([pa.array(list(loop(OneTask(values(batches)))), pa.list_(pa.float64()))], ["row"])

        return np.array([r["row"] for r in rows.repartition(1).mapInArrow(run, "row array<double>").collect()])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([values(batches).tobytes()], pa.binary())], ["rows"])

    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))
    packed = rows.repartition(tasks).mapInArrow(pack, "rows binary").rdd
    training = ManyTasks(packed.map(lambda r: np.frombuffer(r["rows"]).reshape(-1, width)))
    try:
        return loop(training)
    finally:
        training.release()
