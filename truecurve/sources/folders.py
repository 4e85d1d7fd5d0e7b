"""A directory-based commit log for atomic writes.

Each write goes to a new numbered directory and ends with a commit marker. Readers only see marked
directories, so a job that fails midway has no effect, and no write renames or deletes data. This
works on object stores as well as HDFS. Only one writer per path is supported at a time: a write
first claims its commit number, and fails to commit if the next number has been claimed since.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from truecurve.sources.paths import create_file, exists, glob_paths

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_DIR_PATTERN = re.compile(r"(\d+)-([a-z]+)(?:-(.+))?")
_LABEL_PATTERN = re.compile(r"[\w.-]*", re.ASCII)


@dataclass(frozen=True, order=True)
class Commit:
    """A single write. Its ``label`` lets a restarted job detect work that is already committed."""

    number: int
    kind: str
    label: str
    path: str


@dataclass(frozen=True)
class CommitLog:
    """The numbered commit directories under ``path``."""

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        markers = glob_paths(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        return _parse_commits(
            marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers
        )

    def commits_with(self, subdir: str) -> list[Commit]:
        """Return the completed commits that contain ``subdir``."""
        subdir_paths = glob_paths(self.spark, f"{self.path}/*/{subdir}")
        commit_paths = {path.removesuffix(f"/{subdir}") for path in subdir_paths}
        return [commit for commit in self.commits() if commit.path in commit_paths]

    def last(self) -> Commit | None:
        """Return the latest completed commit, or None."""
        return max(self.commits(), default=None)

    def find(self, label: str) -> Commit | None:
        """Return the completed commit with this label, or None."""
        return next(
            (commit for commit in self.commits() if commit.label == label), None
        )

    def abandoned(self) -> list[Commit]:
        """Return the incomplete writes that precede the latest completed commit."""
        completed = set(self.commits())
        latest_number = max((commit.number for commit in completed), default=0)
        return [
            c
            for c in self._started()
            if c.number < latest_number and c not in completed
        ]

    @contextmanager
    def commit(self, kind: str, label: str = "") -> Iterator[Commit]:
        """Yield a new commit, then write its marker unless the block raises."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        started = self._started()
        number = started[-1].number + 1 if started else 1
        while exists(self.spark, self._claim(number)):
            number += 1
        create_file(self.spark, self._claim(number))
        dir_name = f"{number:08d}-{kind}-{label}" if label else f"{number:08d}-{kind}"
        commit = Commit(number, kind, label, f"{self.path}/{dir_name}")
        yield commit
        if exists(self.spark, self._claim(number + 1)):
            raise RuntimeError(f"another job has started to write below {self.path}")
        create_file(self.spark, f"{commit.path}/{_COMMIT_MARKER}")

    def _claim(self, number: int) -> str:
        return f"{self.path}/_claims/{number:08d}"

    def _started(self) -> list[Commit]:
        return _parse_commits(glob_paths(self.spark, f"{self.path}/*"))


def _parse_commits(paths: Iterable[str]) -> list[Commit]:
    matches = (
        (_COMMIT_DIR_PATTERN.fullmatch(path.rsplit("/", 1)[-1]), path) for path in paths
    )
    return sorted(Commit(int(m[1]), m[2], m[3] or "", path) for m, path in matches if m)
