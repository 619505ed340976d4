"""Turns the messy sources of a clinical registry into validated, study-ready tables and import forms."""

from formloom.plans.registry import Registry
from formloom.session import build_session
from formloom.settings import RunSettings

__all__ = ["Registry", "RunSettings", "build_session"]
