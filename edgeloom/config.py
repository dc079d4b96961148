"""Deployment settings of the feed: where files are staged and where edges go.

The values are the layout of the identity feed the tables describe.  Jobs
take a :class:`FeedLayout` so another deployment only changes this object.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Audit-store codes: process 2 is the incremental job; statuses are
# 1 in progress, 2 success, 3 failure.
INCREMENTAL_PROCESS_ID = 2
STATUS_IN_PROGRESS = 1
STATUS_SUCCESS = 2
STATUS_FAILURE = 3


@dataclass(frozen=True)
class FeedLayout:
    """Where staged feed files live and where the edge store is written."""

    # URI of the staging bucket; an object's URI is this plus its key.
    staging_uri: str = "s3://idg-stage-7731/"
    # Prefix holding everything the feed provider stages.
    staging_root: str = "stage/idgraph/"
    # Prefix of the incremental files the nightly job reads.
    incremental_prefix: str = "stage/idgraph/incr/"
    # Output root logged as each file's destination.
    destination_uri: str = "s3://idg-sor-7731/sor/"
    # Sub-directory of the output root that holds incremental edges.
    store_subdir: str = "LV/incr"
    # Size of the header line every non-empty staged file starts with.
    header_bytes: int = 37


DEFAULT_LAYOUT = FeedLayout()

# Run settings shared by the reports over the staged backlog.
DEFAULT_AS_OF = dt.date(2024, 4, 1)
DEFAULT_RUN_START = dt.datetime(2024, 4, 2, 2, 0, 0)
DEFAULT_RUN_ID = "r-20240402"
DEFAULT_TARGET_BYTES = 1024 * 1024


def date_stamp(day: dt.date) -> str:
    """A date as the ``yyyyMMdd`` stamp file names carry."""
    return day.strftime("%Y%m%d")
