"""Dashboard data layer: result sets, slicer-aware measures, pages and extracts."""
