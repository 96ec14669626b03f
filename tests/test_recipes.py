"""Tests that each recipe matches its pure-Python reference implementation."""

import inspect

import pytest
from pyspark.errors import PySparkException

from rowgate.recipes import (
    constraints,
    inputs,
    key_names,
    nesting,
    outputs,
    rules,
    values,
)
from tests.brute_force import recipes as models
from tests.compare import assert_same_rows
from tests.odd_tables import write_table
from tests.samples import at

RECIPES = [
    function
    for module in (inputs, outputs, values, key_names, constraints, nesting, rules)
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
]


@pytest.mark.parametrize("recipe", RECIPES)
def test_recipe_matches_reference_implementation(spark, tables, recipe):
    expected = list(getattr(models, recipe.__name__)(tables))
    assert expected
    assert_same_rows(recipe(spark, tables.folder), expected)


def test_fail_fast_raises_on_single_invalid_row(spark, tmp_path):
    write_table(
        tmp_path, "env_vars", [(1, 7, "A", "x", at(0)), (2, 7, None, "x", at(0))]
    )
    with pytest.raises(
        PySparkException, match='"row":"2","path":"var_name","code":"missing"'
    ):
        outputs.fail_fast(spark, str(tmp_path)).count()
