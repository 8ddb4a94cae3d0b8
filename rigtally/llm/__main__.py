"""Run one corpus operator on an input folder, store its result as Parquet and log a summary."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from rigtally.llm import jobs
from rigtally.session import build_session

_FOLDER_HELP = {
    "input": "folder with the input tables",
    "model": "folder of the language model",
    "output": "folder to create",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, by default that of the process."""
    parser = _build_parser()
    folders = vars(parser.parse_args(argv))
    job = folders.pop("job")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rigtally").setLevel(logging.INFO)
    try:
        job(build_session(), **folders)
    except (FileExistsError, FileNotFoundError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m rigtally.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(named_after: Callable, job: Callable, *folders: str) -> None:
        purpose = named_after.__doc__.splitlines()[0]
        command = commands.add_parser(
            named_after.__name__, help=purpose, description=purpose
        )
        command.set_defaults(job=job)
        for name in folders:
            command.add_argument(
                f"--{name}", dest=f"{name}_dir", required=True, help=_FOLDER_HELP[name]
            )

    for query in jobs.SUMMARIES:
        add(query, partial(jobs.store_query, query=query), "input", "output")
    add(jobs.train_languages, jobs.train_languages, "input", "model")
    add(jobs.identify_languages, jobs.identify_languages, "input", "model", "output")
    return parser


if __name__ == "__main__":
    main()
