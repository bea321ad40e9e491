"""Extract security groups, their users and their categories from captured admin pages."""

from siteroster.layout import SiteLayout
from siteroster.plans.extraction import Extraction
from siteroster.session import build_session

__all__ = ["Extraction", "SiteLayout", "build_session"]
