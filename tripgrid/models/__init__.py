"""Models fitted to the trips: road speed, trip duration, demand and parking sites."""
