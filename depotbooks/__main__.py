from depotbooks.cli import main

raise SystemExit(main())
