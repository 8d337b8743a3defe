import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))



def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from fleetlens.session import OUTPUT_CONF, checkpoint_dir, local_session

    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = local_session(cores=8, shuffle_partitions=8, app="fleetlens-tests", checkpoints=checkpoints)
    session.conf.set(OUTPUT_CONF, str(tmp_path_factory.mktemp("out")))
    checkpoint_dir(session)
    yield session


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path)
