"""The jobs: cleaning, marts, quality, dashboards, reports, audits and refresh."""
