{{neighbors}}
