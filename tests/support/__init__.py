"""Shared test utilities: row builders, comparisons and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
