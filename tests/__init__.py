"""Tests for the tallyboard library."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
