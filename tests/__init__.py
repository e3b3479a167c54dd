"""Test suite for tallyhouse."""

import pytest

pytest.register_assert_rewrite("tests.support")
