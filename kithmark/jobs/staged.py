"""The end-to-end recommendation pipeline, checkpointed by stage so that an interrupted run can resume.

=================== =========================================================
``lists``           the parsed graph, as Parquet
``pair_counts``     ``pair<TAB>count`` in shards
``candidates``      ``user<TAB>candidate:count,...``, ranked and in id order
``results``         ``user_id``, ``candidate_count`` and ``recommendations``
``recommendations`` ``user<TAB>id,id,...`` for every user, in id order
``report.txt``      a human-readable report for the selected users
=================== =========================================================

``progress.json`` records the run's settings and its completed stages.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    lit,
    octet_length,
    replace,
    size,
    split,
    substring_index,
    transform,
)

from kithmark.functions.ids import DEFAULT_SHARDS, id_sort_key
from kithmark.jobs.pair_files import read_shards, write_shards
from kithmark.jobs.recommendations import parse_lists, write_report
from kithmark.operators.graph import pairs, ranking, reports
from kithmark.operators.graph.lists import all_users
from kithmark.plans.scratch import materialize
from kithmark.sources import filesystem
from kithmark.sources.filesystem import Paths
from kithmark.sources.graph_formats import format_list_line, format_tsv_line
from kithmark.sources.outputs import write_table
from kithmark.sources.text_files import read_lines, write_lines

logger = logging.getLogger(__name__)


def run_staged(
    spark: SparkSession,
    source: Paths,
    folder: str,
    resume: bool = False,
    shards: int = DEFAULT_SHARDS,
    k: int = ranking.DEFAULT_LENGTH,
    users: Sequence[int | str] = reports.REPORT_USERS,
    id_type: str = "bigint",
) -> DataFrame:
    """Build all recommendation outputs from adjacency files, checkpointing each stage.

    With ``resume``, stages completed by the previous run are reused. Otherwise, every stage is rerun.
    """
    return Stages(
        spark,
        filesystem.as_list(source),
        folder,
        shards,
        k,
        list(map(str, users)),
        id_type,
    ).run(resume)


@dataclass(frozen=True)
class Stages:
    """The stages of one pipeline run. Each stage writes to the given output path."""

    spark: SparkSession
    source: list[str]
    folder: str
    shards: int
    k: int
    users: list[str]
    id_type: str

    def run(self, resume: bool) -> DataFrame:
        """Run the stages in order and return the results."""
        filesystem.check_job_paths(self.spark, self.source, self.folder)
        stages = {
            "lists": self.parse_lists,
            "pair_counts": self.count_pairs,
            "candidates": self.list_candidates,
            "results": self.choose_best,
            "recommendations": self.write_recommendations,
            "report.txt": self.write_report,
        }
        finished = self._finished_stages() if resume else []
        for name, stage in stages.items():
            if name in finished:
                logger.info("reusing stage %s", name)
                continue
            # Also record progress before the stage, so stale output is never mistaken for this run's.
            self._record(finished)
            stage(self._path(name))
            finished.append(name)
        self._record(finished)
        return self._results()

    def parse_lists(self, output: str) -> None:
        """Parse the adjacency files."""
        write_table(
            parse_lists(self.spark, self.source, self.id_type, for_pair_files=True),
            output,
        )

    def count_pairs(self, output: str) -> None:
        """Count mutual friends for pairs of users who are not already friends."""
        write_shards(pairs.candidate_pairs(self._lists()), output, self.shards)

    def list_candidates(self, output: str) -> None:
        """Write one line of ranked candidates per user, omitting users with no candidates."""
        counts_df = read_shards(self.spark, self._path("pair_counts")).select(
            substring_index("pair_key", ",", 1).cast(self.id_type).alias("user_a"),
            substring_index("pair_key", ",", -1).cast(self.id_type).alias("user_b"),
            "mutual_count",
        )
        # The total size of the friend lists containing a user is a cheap upper bound on their candidate count.
        reach_df = self._lists().select(
            explode("friends").alias("user_id"), size("friends").alias("reach")
        )
        lines_df = materialize(
            ranking.candidate_lists(pairs.to_directed_pairs(counts_df), reach_df)
        )
        write_lines(
            lines_df,
            format_tsv_line("user_id", "candidates"),
            output,
            order_by=id_sort_key(lines_df, "user_id"),
        )

    def choose_best(self, output: str) -> None:
        """Count each user's candidates and keep the top k in one pass, parsing only the first k entries per line."""
        candidates = substring_index("line", "\t", -1)
        top_entries = split(substring_index(candidates, ",", self.k), ",")
        parsed_df = read_lines(self.spark, self._path("candidates")).select(
            substring_index("line", "\t", 1).cast(self.id_type).alias("user_id"),
            (octet_length("line") - octet_length(replace("line", lit(":")))).cast(
                "bigint"
            ),
            transform(
                top_entries,
                lambda entry: substring_index(entry, ":", 1).cast(self.id_type),
            ),
        )
        top_k_df = parsed_df.toDF("user_id", "candidate_count", "recommendations")
        write_table(
            ranking.fill_missing_users(all_users(self._lists()), top_k_df).fillna(
                0, ["candidate_count"]
            ),
            output,
        )

    def write_recommendations(self, output: str) -> None:
        """Write the final recommendations file, sorted by user id."""
        results_df = self._results()
        write_lines(
            results_df,
            format_list_line("recommendations"),
            output,
            order_by=id_sort_key(results_df, "user_id"),
        )

    def write_report(self, output: str) -> None:
        """Write the report for the selected users."""
        results_df = self._results().drop("candidate_count")
        write_report(
            reports.build_report_users(results_df, self.users), results_df, output
        )

    def _lists(self) -> DataFrame:
        schema = f"user_id {self.id_type}, friends array<{self.id_type}>"
        return self.spark.read.schema(schema).parquet(self._path("lists"))

    def _results(self) -> DataFrame:
        schema = f"user_id {self.id_type}, candidate_count bigint, recommendations array<{self.id_type}>"
        return self.spark.read.schema(schema).parquet(self._path("results"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _settings(self) -> dict:
        return {
            name: getattr(self, name)
            for name in ("source", "shards", "k", "users", "id_type")
        }

    def _record(self, finished: list[str]) -> None:
        progress = json.dumps(
            {"settings": self._settings(), "finished": finished}, indent=2
        )
        filesystem.write_small_file(self.spark, self._path("progress.json"), progress)

    def _finished_stages(self) -> list[str]:
        """Return the stages recorded as completed, stopping at the first whose output is missing."""
        path = self._path("progress.json")
        if not filesystem.exists(self.spark, path):
            return []
        try:
            progress = json.loads(filesystem.read_small_file(self.spark, path))
        except json.JSONDecodeError:
            logger.warning("%s was left incomplete; starting over", path)
            return []
        if progress["settings"] != self._settings():
            raise ValueError(
                f"cannot resume: the run in {self.folder} has the settings {progress['settings']}"
            )
        return list(
            takewhile(
                lambda name: filesystem.exists(self.spark, self._path(name)),
                progress["finished"],
            )
        )
