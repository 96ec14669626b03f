"""Tests that the README example prints its documented output."""

import re
from pathlib import Path


def test_first_example_prints_documented_output(spark, capsys):
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    code, expected_output = (
        re.search(rf"```{language}\n(.*?)```", readme, re.S)[1]
        for language in ("python", "text")
    )
    exec(code, {"spark": spark})
    assert capsys.readouterr().out.strip() == expected_output.strip()
