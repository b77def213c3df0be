"""Detect license texts and notices in documents."""

from tillmark.llm.licenses.scanning import scan_licenses
from tillmark.llm.licenses.templates import LicenseTemplate, standard_templates

__all__ = ["LicenseTemplate", "scan_licenses", "standard_templates"]
