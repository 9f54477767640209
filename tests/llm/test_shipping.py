"""Test that task dependencies are pickled by value, so executors do not need the package installed."""

import inspect
import pkgutil
import subprocess
import sys
from importlib import import_module

from pyspark import cloudpickle

from tallymark import llm
from tallymark.llm.queries import load_standard_vocabulary

_UNPICKLE_WITHOUT_PACKAGE_SCRIPT = "import pickle, sys; sys.modules['tallymark.llm'] = None; pickle.load(sys.stdin.buffer)"


def test_all_functions_and_classes_are_pickled_by_value():
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(llm.__path__, f"{llm.__name__}.")
    ]
    definitions = [
        value
        for module in modules
        for value in vars(module).values()
        if inspect.getmodule(value) is module
    ]
    payload = cloudpickle.dumps([load_standard_vocabulary(), *definitions])
    result = subprocess.run(
        [sys.executable, "-c", _UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=payload,
        capture_output=True,
    )
    assert not result.returncode, result.stderr.decode()
