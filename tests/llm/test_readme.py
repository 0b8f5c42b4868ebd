"""Tests that the examples in the package README run as written."""

import re
from pathlib import Path

import pytest

from tallymill import llm

README = Path(llm.__file__).with_name("README.md")
EXAMPLES = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)


@pytest.mark.parametrize("example", EXAMPLES, ids=range(len(EXAMPLES)))
def test_example_runs(spark, sample_folder, tmp_path, example):
    exec(example, {"spark": spark, "folder": sample_folder, "output": tmp_path})
