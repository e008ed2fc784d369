"""The analytics and log jobs as DataFrame transformations."""
