"""Run one of the ready-made corpus jobs on a folder that holds `documents.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

from footfall.cli import run_job_cli
from footfall.llm import jobs
from footfall.plans.catalog import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_job_cli(discover_jobs(jobs), __doc__, argv)


if __name__ == "__main__":
    main()
