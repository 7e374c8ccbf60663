"""Tests for tagtide. `TEST_DATA_DIR` must point to the directory containing the sample tables."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
