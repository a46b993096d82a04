"""Tests for filters, rosters and consistency between subscriber views."""

import json
import logging

import pytest
from listpulse.operators.hosts import rollup_by_domain
from listpulse.operators.subscribers import (
    count_filtered_members,
    build_subscriber_funnel,
)
from listpulse.plans import gauges
from listpulse.plans.operations_sql import DOMAIN_ROLLUP
from listpulse.sources.filter_setting import InvalidSetting
from tests.warehouses import write_warehouse


def test_invalid_active_setting_raises(spark, tmp_path):
    with pytest.raises(InvalidSetting):
        gauges.filtered_members_total(
            spark, write_warehouse(tmp_path, {"filter_setting": [("active", "{")]})
        )
