"""Rejected message lines against reference SQL; with the valid lines they are all lines."""

import pytest

from signalworks.plans import messages
from tests.oracle import assert_matches, data_root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_quarantine(spark, name):
    root = data_root(name)
    rejected = assert_matches(messages.message_quarantine(spark, root), messages.MESSAGE_QUARANTINE_SQL, root)
    parsed = messages.message_line_parse(spark, root)
    assert rejected + parsed.where("valid").count() == parsed.count()
