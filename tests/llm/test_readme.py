"""Test that the example in the package README runs."""

import os
import re
from importlib import resources


def test_readme_example_runs(spark, tiny_dir):
    readme = (
        resources.files("sliceworks.llm")
        .joinpath("README.md")
        .read_text(encoding="utf-8")
    )
    (code,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark}
    exec(
        code.replace("/data/tables", tiny_dir).replace(
            "/data/tokenizers", os.environ["TOKENIZER_DIR"]
        ),
        namespace,
    )
    assert len(namespace["sequences"].first().ids) == 4 * 4096
