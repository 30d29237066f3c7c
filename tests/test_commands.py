import pytest

from classmill.__main__ import main
from classmill.sources.datasets import read_table


def test_error_lists_missing_options(capsys):
    with pytest.raises(SystemExit):
        main(["release", "--source", "anywhere"])
    assert "--workspace, --model" in capsys.readouterr().err
