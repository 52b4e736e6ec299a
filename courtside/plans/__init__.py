"""The analyses, one function per question over the fact."""
