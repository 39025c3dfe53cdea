import pytest

from ledgerlint.session import local_session
from tests.helpers import duck_connection, tables_dir


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return tables_dir("odd")


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return duck_connection(sf_small)


@pytest.fixture(scope="session")
def duck_mid(sf_mid):
    return duck_connection(sf_mid)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)
