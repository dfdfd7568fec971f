from __future__ import annotations

import pytest

from siteledger import cli
from siteledger.definitions import list_sql_definitions
from tests.building import order


def test_help_lists_a_command_for_every_sql_definition(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(list_sql_definitions()) <= set(capsys.readouterr().out.split())
