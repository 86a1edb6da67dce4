import subprocess
import sys

from pyspark import cloudpickle

from gridmix.operators import components
from gridmix.sources import fetching, xlsx
from gridmix.storage import files
from gridmix.weather import weibull

LOAD_WITHOUT_PACKAGE = """
import pickle, sys
sys.modules["gridmix"] = None
pickle.load(sys.stdin.buffer)
"""


def test_executor_functions_unpickle_without_package_installed():
    executor_functions = [
        components.lowest_connected,
        fetching.Service().fetch_batches,
        files._write_batches,
        weibull._fit_point,
        xlsx.decode_batches,
    ]
    command = [sys.executable, "-c", LOAD_WITHOUT_PACKAGE]
    subprocess.run(command, input=cloudpickle.dumps(executor_functions), check=True)
