"""Writers. Every streaming sink here is idempotent per batch id, so a batch
replayed after a failure rewrites its own output instead of adding to it."""
