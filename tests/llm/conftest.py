"""A check that comes with every test of the corpus operators."""

import pickle
import subprocess
import sys

import pytest
from pyspark import SparkContext
from pyspark.serializers import CloudPickleSerializer

UNPICKLE_WITHOUT_LIBRARY_SCRIPT = """
import pickle, sys
import pyspark.core.broadcast
pyspark.core.broadcast._from_id = int
sys.modules["emberline"] = None
for function in pickle.load(sys.stdin.buffer):
    pickle.loads(function)
"""


@pytest.fixture(scope="module", autouse=True)
def executors_need_no_library():
    """Local workers find the library in the working folder; a cluster's executors may not."""
    sent = []
    dumps = CloudPickleSerializer.dumps
    broadcast = SparkContext.broadcast

    def record(serializer, function):
        sent.append(dumps(serializer, function))
        return sent[-1]

    def record_value(context, value):
        sent.append(pickle.dumps(value))
        return broadcast(context, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SparkContext, "broadcast", record_value)
        patch.setattr(CloudPickleSerializer, "dumps", record)
        yield
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT]
    loaded = subprocess.run(
        command, input=pickle.dumps(sent), capture_output=True, check=False
    )
    assert loaded.returncode == 0, loaded.stderr.decode()
