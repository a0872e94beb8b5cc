from __future__ import annotations

from datetime import date

import pytest

from shipledger.cli import build_parser, run
from shipledger.jobs import discover_jobs


def parse_command(command: str):
    return build_parser().parse_args(command.split())


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
