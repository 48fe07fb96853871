"""DataFrame -> DataFrame operators.

* ``extract``  - projection, filters, keyset delta, pages, cursor
* ``merge``    - upsert, insert-ignore, latest version per key, merge counts, collated upsert
* ``runs``     - run log, status, retention, backoff, failure and volume reports
* ``specs``    - job-spec normalization and validation
* ``quality``  - reconciliation and row checks
* ``feed``     - change-feed analytics
* ``scan``     - range-split running totals used by the ordered reports
"""
