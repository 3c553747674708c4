"""Column expressions shared by batch and streaming jobs."""

from svcwatch.functions.expressions import (
    clip_round,
    nan_to_null,
    safe_ratio,
    seconds_between,
    uniform_draw,
    normal_draw,
)
