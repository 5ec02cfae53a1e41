"""DataFrame-to-DataFrame transformations that do not depend on file paths or the system clock.

Most are lazy. A few trigger a job first, to measure a size or to materialize a result that they use twice.
"""
