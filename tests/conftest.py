import pytest

from draftwatch.session import session_builder
from tests.golden import GOLDEN_TABLES
from tests.messy import generate_messy_tables
from tests.support import write_vault


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone where DST skips midnight, to expose time zone dependencies."""
    session = (
        session_builder("draftwatch-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Havana")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def golden_folder(tmp_path_factory):
    return write_vault(tmp_path_factory.mktemp("golden"), GOLDEN_TABLES)


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_vault(tmp_path_factory.mktemp("messy"), generate_messy_tables())
