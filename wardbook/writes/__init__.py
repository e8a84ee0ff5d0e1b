"""Writers convert a batch of requests into `Changes`, equivalent to applying them sequentially.

A writer takes a `Database` and a feed, selects the requests it handles and never mutates its
input. A request that fails validation is rejected with the first applicable reason, and the rest
of the batch is still processed. `commit` persists the result to a database directory.
"""
