"""Attribute runtime objects (containers, Kubernetes Jobs, pods) to job steps.

A step's container is named after its job: the job id plus ``-copy``,
``-upload`` or ``-delete``, or the bare job id for the plugin step. A step-type
label may override the type (never the id). Of the label keys given, the first
one holding a non-empty value decides; if that value is not a step name it is
ignored and the name suffix stands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtrail.functions.vocab import NAME_SUFFIXES, STEPS


def _suffix_type(name: Column) -> Column:
    expr = None
    for suffix, step in NAME_SUFFIXES.items():
        cond = name.endswith(suffix)
        expr = F.when(cond, F.lit(step)) if expr is None else expr.when(cond, F.lit(step))
    return expr


def job_id_of(name: Column) -> Column:
    """The job id: the name with one trailing step suffix removed."""
    expr = None
    for suffix in NAME_SUFFIXES:
        cond = name.endswith(suffix)
        cut = name.substr(F.lit(1), F.length(name) - F.lit(len(suffix)))
        expr = F.when(cond, cut) if expr is None else expr.when(cond, cut)
    return expr.otherwise(name)


def label_value(labels: Column, keys: Sequence[str]) -> Column:
    """The first non-empty value among ``keys`` of a label map, else null."""
    values = [F.nullif(F.try_element_at(labels, F.lit(k)), F.lit("")) for k in keys]
    return values[0] if len(values) == 1 else F.coalesce(*values)


def job_type_of(name: Column, labels: Column | None = None, keys: Sequence[str] = ()) -> Column:
    """The step type: a valid type label if present, else the name suffix, else plugin."""
    by_name = F.coalesce(_suffix_type(name), F.lit("plugin"))
    if labels is None or not keys:
        return by_name
    label = label_value(labels, keys)
    return F.when(label.isin(*STEPS), label).otherwise(by_name)
