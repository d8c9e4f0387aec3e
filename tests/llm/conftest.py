import pytest

from cartlake.llm.lookups import BROADCAST_BYTES_OPTION


@pytest.fixture
def nothing_broadcast(set_option):
    """Disable broadcast joins to simulate a corpus whose lookup tables are too large for them."""
    set_option(BROADCAST_BYTES_OPTION, -1)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
