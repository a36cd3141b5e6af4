"""Reports, alert-log maintenance and audits built on the monitor."""
