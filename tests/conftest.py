import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from indicator_mart.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app_name="indicator_mart_tests")
    yield session
    session.stop()
