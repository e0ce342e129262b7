"""Stop jobs at the worst moments: when their rows are written but not yet committed."""

from collections import defaultdict
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.files import Folder


class Stopped(Exception):
    """Stands for the end of the process."""


@contextmanager
def stopped_before_commit():
    """The code inside must try to commit, and is stopped there."""
    with patch.object(Folder, "create_text", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        yield


def run_with_injected_crashes(job, stops_per_table=1, spared=None):
    """Stop ``job`` before each table's first commits, retry it until it ends, and return its result.

    Tables with ``spared`` in their path commit undisturbed.
    """
    commit = Folder.create_text
    stops = defaultdict(set)

    def commit_or_stop(folder, name, text):
        is_spared = spared is not None and spared in folder.path
        if (
            not is_spared
            and name not in stops[folder.path]
            and len(stops[folder.path]) < stops_per_table
        ):
            stops[folder.path].add(name)
            raise Stopped
        commit(folder, name, text)

    with patch.object(Folder, "create_text", commit_or_stop):
        while True:
            try:
                return job()
            except Stopped:
                continue
            except StreamingQueryException as error:
                if Stopped.__name__ not in str(error):
                    raise
