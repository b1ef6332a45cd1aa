import pytest


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    """Run a test twice: once with broadcasts and once with the shuffle-based paths used for large tables."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
