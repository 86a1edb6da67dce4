"""Storage for jobs: the shared work folder, persisted tables and rejection reports."""
