"""Load, review and report on card stock and the branch network."""

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from stockflow.cli import reports, sql, stock
from stockflow.scratch import scratch_scope
from stockflow.session import build_session
from stockflow.settings import DEFAULTS, Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so failures exit with a non-zero status."""
    parser = argparse.ArgumentParser(prog="stockflow", description=__doc__)
    parser.add_argument(
        "--settings",
        type=_read_settings,
        default=DEFAULTS,
        metavar="FILE",
        help="a TOML file that overrides labels, code lists and thresholds",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command_module in (stock, reports, sql):
        command_module.add_commands(subparsers.add_parser)
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stockflow").setLevel(logging.INFO)
    with scratch_scope():
        options.run(build_session(), options)


def _read_settings(file: str) -> Settings:
    return Settings.from_toml(Path(file).read_text(encoding="utf-8"))
