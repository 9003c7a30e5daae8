"""Test that every required job parameter is exposed as a command-line option."""

from __future__ import annotations

import inspect

import pytest
from tidemark import cli


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_required_parameters_are_cli_options(command):
    _, *parameters = inspect.signature(cli.COMMANDS[command]).parameters.values()
    required_args = {
        param.name: f"a {param.name}"
        for param in parameters
        if param.default is param.empty
    }
    argv = [
        arg
        for name, value in required_args.items()
        for arg in ("--" + name.replace("_", "-"), value)
    ]
    assert (
        vars(cli.build_parser().parse_args([command, *argv])).items()
        >= required_args.items()
    )
