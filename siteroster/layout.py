"""URL paths and HTML element ids of a site's admin pages."""

import re
from dataclasses import dataclass

# Site-relative paths of the two admin pages, and their server-generated element ids.
LISTING_PATH = "_layouts/15/PWA/Admin/ManageGroups.aspx"
DETAIL_PATH = "_layouts/15/PWA/Admin/AddModifyGroup.aspx?groupUid="
GRID_ROW_ID = "GridDataRow"
USERS_CONTAINER_ID = "ctl00_ctl00_PlaceHolderMain_PWA_PlaceHolderMain_idFormSectionUsers_ctl02_idSwpUsers_BetaList_Container"
CATEGORIES_CONTAINER_ID = "ctl00_ctl00_PlaceHolderMain_PWA_PlaceHolderMain_idFormSectionCategories_ctl02_idSwpCategories_BetaList_Container"


@dataclass(frozen=True)
class SiteLayout:
    """Deployment-specific configuration for extraction.

    The default ``domain`` and ``login_host`` are placeholders; set them for your deployment.
    """

    domain: str = "sharepoint.example"
    login_host: str = "login.signon.example"
    listing_path: str = LISTING_PATH
    detail_path: str = DETAIL_PATH
    grid_row_id: str = GRID_ROW_ID
    users_container_id: str = USERS_CONTAINER_ID
    categories_container_id: str = CATEGORIES_CONTAINER_ID

    @property
    def site_pattern(self) -> str:
        """Java regular expression that matches an entire normalized site URL."""
        return rf"\Ahttps://[a-zA-Z0-9-]+\.{re.escape(self.domain)}/sites/[a-zA-Z0-9_-]+/\z"

    @property
    def site_form(self) -> str:
        """The expected site URL format, for user-facing messages."""
        return f"https://TENANT.{self.domain}/sites/NAME/"


DEFAULT_LAYOUT = SiteLayout()
