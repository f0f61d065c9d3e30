"""Iterative DataFrame computation with periodic checkpoints to truncate the plan and lineage."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kithmark.plans.scratch import save

CHECKPOINT_INTERVAL = 5


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], times: int
) -> DataFrame:
    """Apply ``step`` a fixed number of times. The step should read its input only once.

    Iterations between checkpoints run as one job, so they can reuse the shuffle of any table they all join.
    """
    checkpoint = None
    for iteration in range(1, times + 1):
        state = step(state)
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == times:
            previous, checkpoint = checkpoint, save(state)
            state = checkpoint.rows
            if previous:
                previous.discard()
    return state
