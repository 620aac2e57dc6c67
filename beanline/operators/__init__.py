"""Reusable DataFrame operators."""

from beanline.operators.maintenance import insert_if_absent, patch, replace_children, upsert
from beanline.operators.replay import replay
from beanline.operators.scan import previous_value, running_agg
from beanline.operators.topk import latest_per_key

__all__ = ["insert_if_absent", "latest_per_key", "patch", "previous_value", "replace_children", "replay", "running_agg", "upsert"]
