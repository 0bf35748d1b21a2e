"""Spark jobs and reports that process personal-finance ledgers across all users."""

from ledgerloom.scope import Scope
from ledgerloom.session import build_session
from ledgerloom.sources.ledger import Ledger, open_ledger

__all__ = ["Ledger", "Scope", "build_session", "open_ledger"]
