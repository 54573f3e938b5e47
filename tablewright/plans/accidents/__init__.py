"""Car-sharing jobs: road accident trends and driver fault prediction."""
